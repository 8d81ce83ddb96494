WITH comp AS (SELECT company_id, nullif(name, '') AS name, nullif(cnpj, '') AS cnpj, nullif(caepf, '') AS caepf, status FROM company),
q AS (SELECT * FROM comp WHERE coalesce(cnpj, caepf) IS NOT NULL
        AND EXISTS (SELECT 1 FROM contract c WHERE c.company_id = comp.company_id))
SELECT coalesce(cnpj, caepf) AS tax_id, min(name) AS name,
       CAST(max(CASE WHEN cnpj IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS is_caepf,
       count(DISTINCT company_id) AS companies
FROM q GROUP BY 1
