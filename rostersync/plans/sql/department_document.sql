WITH comp AS (SELECT company_id, nullif(name, '') AS name, nullif(cnpj, '') AS cnpj, nullif(caepf, '') AS caepf, status FROM company),
q AS (SELECT * FROM comp
      WHERE status = 'A' AND coalesce(cnpj, caepf) IS NOT NULL
        AND EXISTS (SELECT 1 FROM contract c WHERE c.company_id = comp.company_id AND c.nature = '3')),
g AS (SELECT coalesce(cnpj, caepf) AS tax_id, min(name) AS name,
             CAST(max(CASE WHEN cnpj IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS is_caepf
      FROM q GROUP BY 1),
pending AS (SELECT * FROM g WHERE NOT EXISTS (SELECT 1 FROM department_map d WHERE d.tax_id = g.tax_id))
SELECT regexp_replace(coalesce(tax_id, ''), '[^0-9]', '', 'g') AS tax_key, '27552' AS cd_empresa, substr(name, 1, 70) AS nome, tax_id AS nr_cgc,
       CAST(NULL AS VARCHAR) AS cd_orgao, CAST(NULL AS VARCHAR) AS cd_grupo,
       CAST(2 AS INTEGER) AS tpempresa, CAST(2 AS INTEGER) AS classificacao, is_caepf
FROM pending
