WITH comp AS (SELECT company_id, nullif(name, '') AS name, nullif(cnpj, '') AS cnpj, nullif(caepf, '') AS caepf, status FROM company)
SELECT co.company_id, co.cnpj, co.caepf, count(*) AS contracts
FROM comp co JOIN contract c ON c.company_id = co.company_id
WHERE co.status = 'A' AND coalesce(co.cnpj, co.caepf) IS NOT NULL AND c.nature = '3'
GROUP BY co.company_id, co.cnpj, co.caepf
