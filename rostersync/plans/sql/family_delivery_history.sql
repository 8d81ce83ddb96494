WITH a AS (SELECT family_id, run_at, bool_or(coalesce(status = 'OK_VIDA', false)) AS ok FROM delivery_log WHERE kind = 'family' GROUP BY ALL),
last_ok AS (SELECT family_id, max(run_at) AS at FROM a WHERE ok GROUP BY family_id)
SELECT f.family_id,
       (SELECT count(*) FROM a WHERE a.family_id = f.family_id) AS attempts,
       (SELECT count(*) FROM a WHERE a.family_id = f.family_id AND NOT ok) AS failures,
       (SELECT min(run_at) FROM a WHERE a.family_id = f.family_id) AS first_attempt_at,
       (SELECT max(run_at) FROM a WHERE a.family_id = f.family_id) AS last_attempt_at,
       (SELECT min(run_at) FROM a WHERE a.family_id = f.family_id AND ok) AS first_success_at,
       (SELECT count(*) FROM a LEFT JOIN last_ok l USING (family_id) WHERE a.family_id = f.family_id AND NOT ok AND (l.at IS NULL OR run_at > l.at)) AS failing_runs,
       (SELECT count(DISTINCT member_id) FROM delivery_log d WHERE d.family_id = f.family_id AND kind = 'dependent' AND status = 'OK_DEP') AS dependents_delivered
FROM (SELECT DISTINCT family_id FROM delivery_log) f
