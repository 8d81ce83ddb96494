WITH mem AS (SELECT m.member_id, m.contract_id FROM plan_member m
             WHERE m.status = 'A' AND EXISTS (SELECT 1 FROM member_addon a WHERE a.member_id = m.member_id
                                              AND a.product_id BETWEEN 301000101 AND 301000105 AND a.cancelled_at IS NULL)),
r AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY checked_at DESC, log_id DESC) AS rn,
             bool_or(status = 'ENCONTRADO') OVER (PARTITION BY member_id) AS ever_found
      FROM presence_log WHERE member_id IS NOT NULL),
last AS (SELECT member_id, status, ever_found FROM r WHERE rn = 1)
SELECT mem.contract_id, count(*) AS members,
       count(*) FILTER (WHERE last.ever_found) AS found,
       count(*) FILTER (WHERE NOT last.ever_found AND last.status = 'NAO_ENCONTRADO') AS not_found,
       count(*) FILTER (WHERE NOT last.ever_found AND last.status = 'ERRO') AS errors,
       count(*) FILTER (WHERE last.member_id IS NULL) AS unchecked
FROM mem LEFT JOIN last ON last.member_id = mem.member_id
GROUP BY mem.contract_id
