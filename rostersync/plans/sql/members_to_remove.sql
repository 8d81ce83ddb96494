WITH dental AS (SELECT * FROM member_addon WHERE product_id BETWEEN 301000101 AND 301000105),
entitled AS (SELECT *, regexp_replace(coalesce(cpf, ''), '[^0-9]', '', 'g') AS k FROM plan_member m
             WHERE status = 'A' AND EXISTS (SELECT 1 FROM dental d WHERE d.member_id = m.member_id AND cancelled_at IS NULL)),
checks AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY checked_at DESC, log_id DESC) AS n FROM presence_log
           WHERE member_id IS NOT NULL AND status IN ('ENCONTRADO', 'NAO_ENCONTRADO')),
found AS (SELECT member_id, regexp_replace(coalesce(cpf, ''), '[^0-9]', '', 'g') AS cpf, checked_at AS found_at FROM checks WHERE n = 1 AND status = 'ENCONTRADO')
SELECT f.member_id, f.cpf,
       CASE WHEN m.member_id IS NULL THEN 'unknown' WHEN m.status IS DISTINCT FROM 'A' THEN 'inactive'
            WHEN EXISTS (SELECT 1 FROM dental d WHERE d.member_id = f.member_id) THEN 'cancelled' ELSE 'no_addon' END AS reason,
       (SELECT max(cancelled_at) FROM dental d WHERE d.member_id = f.member_id) AS ended_at, f.found_at
FROM found f LEFT JOIN plan_member m USING (member_id)
WHERE NOT EXISTS (SELECT 1 FROM entitled e WHERE e.member_id = f.member_id)
  AND NOT EXISTS (SELECT 1 FROM entitled e WHERE e.k = f.cpf AND e.k <> '')
  AND NOT (coalesce(m.status = 'A' AND m.member_type = 'T', false) AND EXISTS (SELECT 1 FROM entitled e WHERE e.holder_id = f.member_id))
