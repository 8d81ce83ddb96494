WITH comp AS (SELECT company_id, nullif(name, '') AS name, nullif(cnpj, '') AS cnpj, nullif(caepf, '') AS caepf, status FROM company),
dm AS (SELECT nullif(tax_id, '') AS tax_id, department_id FROM department_map),
cd AS (
    SELECT co.company_id,
           CASE WHEN bool_or(dm.tax_id = co.cnpj) THEN 'cnpj' ELSE 'caepf' END AS matched_by,
           CASE WHEN bool_or(dm.tax_id = co.cnpj)
                THEN min(dm.department_id) FILTER (WHERE dm.tax_id = co.cnpj)
                ELSE min(dm.department_id) FILTER (WHERE dm.tax_id = co.caepf) END AS department_id
    FROM comp co JOIN dm ON (dm.tax_id = co.cnpj OR dm.tax_id = co.caepf)
    GROUP BY co.company_id),
addon AS (SELECT member_id, max(started_at) AS addon_started_at FROM member_addon WHERE product_id BETWEEN 301000101 AND 301000105 AND cancelled_at IS NULL GROUP BY member_id),
elig AS (
    SELECT m.member_id, m.holder_id, m.contract_id, c.company_id, m.cpf, m.name, m.member_type,
           cd.department_id, a.addon_started_at, m.person_id,
           CASE WHEN m.holder_id IS NOT NULL AND m.holder_id <> 0 THEN m.holder_id ELSE m.member_id END AS family_id
    FROM plan_member m
    JOIN addon a ON a.member_id = m.member_id
    JOIN contract c ON c.contract_id = m.contract_id
    JOIN cd ON cd.company_id = c.company_id
    WHERE m.status = 'A'
      AND m.member_id NOT IN (SELECT member_id FROM presence_log WHERE status = 'ENCONTRADO')),
since AS (SELECT member_id, min(recorded_at) AS eligible_since FROM member_addon WHERE product_id BETWEEN 301000101 AND 301000105 AND cancelled_at IS NULL GROUP BY member_id)
SELECT e.member_id, e.family_id, s.eligible_since
FROM elig e JOIN since s ON s.member_id = e.member_id
WHERE s.eligible_since >= TIMESTAMP '2025-06-01 00:00:00' AND s.eligible_since < TIMESTAMP '2025-06-02 00:00:00'
