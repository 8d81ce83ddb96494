WITH comp AS (SELECT company_id, nullif(name, '') AS name, nullif(cnpj, '') AS cnpj, nullif(caepf, '') AS caepf, status FROM company),
dm AS (SELECT nullif(tax_id, '') AS tax_id, department_id FROM department_map),
cd AS (
    SELECT co.company_id,
           CASE WHEN bool_or(dm.tax_id = co.cnpj) THEN 'cnpj' ELSE 'caepf' END AS matched_by,
           CASE WHEN bool_or(dm.tax_id = co.cnpj)
                THEN min(dm.department_id) FILTER (WHERE dm.tax_id = co.cnpj)
                ELSE min(dm.department_id) FILTER (WHERE dm.tax_id = co.caepf) END AS department_id
    FROM comp co JOIN dm ON (dm.tax_id = co.cnpj OR dm.tax_id = co.caepf)
    GROUP BY co.company_id)
SELECT company_id, matched_by, department_id FROM cd
