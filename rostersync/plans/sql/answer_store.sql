WITH a AS (
    SELECT kind, key, responded_at AS given_at, NULL AS log_id, 1 AS source, http_status, body
    FROM partner_response WHERE kind IN ('member_lookup', 'postal', 'department_lookup')
    UNION ALL
    SELECT 'member_lookup', regexp_replace(cpf, '[^0-9]', '', 'g'), checked_at, log_id, 0, http_status, body
    FROM presence_log WHERE regexp_matches(cpf, '[0-9]')),
best AS (
    SELECT * FROM a WHERE http_status < 500
    QUALIFY row_number() OVER (PARTITION BY kind, key ORDER BY given_at DESC, source, log_id DESC NULLS LAST) = 1),
k AS (SELECT DISTINCT kind, key FROM a)
SELECT k.kind, k.key, best.http_status, best.body, best.given_at AS answered_at,
       (SELECT count(DISTINCT f.given_at) FROM a f
        WHERE f.kind = k.kind AND f.key = k.key AND (f.http_status IS NULL OR f.http_status >= 500)
          AND (best.given_at IS NULL OR f.given_at > best.given_at)) AS failures
FROM k LEFT JOIN best ON best.kind = k.kind AND best.key = k.key
