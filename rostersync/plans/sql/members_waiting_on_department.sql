WITH comp AS (SELECT company_id, nullif(name, '') AS name, nullif(cnpj, '') AS cnpj, nullif(caepf, '') AS caepf, status FROM company),
dm AS (SELECT nullif(tax_id, '') AS tax_id, department_id FROM department_map)
SELECT coalesce(co.cnpj, co.caepf) AS tax_id, count(DISTINCT m.member_id) AS members, count(DISTINCT co.company_id) AS companies
FROM plan_member m
JOIN contract c ON c.contract_id = m.contract_id
JOIN comp co ON co.company_id = c.company_id
WHERE m.status = 'A'
  AND EXISTS (SELECT 1 FROM member_addon a WHERE a.member_id = m.member_id AND a.product_id BETWEEN 301000101 AND 301000105 AND a.cancelled_at IS NULL)
  AND NOT EXISTS (SELECT 1 FROM dm WHERE dm.tax_id = co.cnpj OR dm.tax_id = co.caepf)
GROUP BY 1
