WITH s AS (SELECT member_id, min(run_at) AS delivered_at FROM delivery_log WHERE status IN ('OK_VIDA', 'OK_DEP') GROUP BY member_id)
SELECT member_id, delivered_at,
       (SELECT count(DISTINCT run_at) FROM delivery_log d WHERE d.member_id = s.member_id AND d.run_at > s.delivered_at) AS resent_runs,
       CASE WHEN EXISTS (SELECT 1 FROM presence_log p WHERE p.member_id = s.member_id AND checked_at >= delivered_at AND status = 'ENCONTRADO') THEN 'confirmed'
            WHEN EXISTS (SELECT 1 FROM presence_log p WHERE p.member_id = s.member_id AND checked_at >= delivered_at AND status = 'NAO_ENCONTRADO') THEN 'missing'
            ELSE 'unchecked' END AS outcome,
       (SELECT min(checked_at) FROM presence_log p WHERE p.member_id = s.member_id AND checked_at >= delivered_at AND status = 'ENCONTRADO') AS found_at
FROM s
