WITH last_run AS (SELECT member_id, max(run_at) AS at FROM delivery_log GROUP BY member_id),
ok AS (SELECT DISTINCT member_id, run_at FROM delivery_log WHERE status IN ('OK_VIDA', 'OK_DEP')),
f AS (SELECT d.*, coalesce(trim(regexp_replace(regexp_replace(lower(message), '[0-9]+', '#', 'g'), '[ \t\n\v\f\r]+', ' ', 'g')), '') AS reason,
             d.run_at = l.at AND NOT EXISTS (SELECT 1 FROM ok WHERE ok.member_id = d.member_id AND ok.run_at = d.run_at) AS is_open
      FROM delivery_log d JOIN last_run l USING (member_id) WHERE status IN ('ERRO_VIDA', 'ERRO_DEP'))
SELECT http_status, reason, count(DISTINCT member_id) AS members, count(DISTINCT member_id) FILTER (WHERE is_open) AS open_members,
       count(DISTINCT run_at) AS runs, min(run_at) AS first_seen_at, max(run_at) AS last_seen_at
FROM f GROUP BY http_status, reason
