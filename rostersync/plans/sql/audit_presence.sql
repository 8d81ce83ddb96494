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
ml AS (SELECT DISTINCT key, http_status, body, error FROM partner_response WHERE kind = 'member_lookup'),
mlj AS (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM ml),
mln AS (SELECT *, CASE WHEN json_type(j) = 'ARRAY' THEN json_array_length(j) END AS n FROM mlj),
cl AS (SELECT key, http_status, body, error, n,
              CASE WHEN NOT coalesce(http_status BETWEEN 200 AND 299, false) THEN 'ERRO'
                   WHEN coalesce(n > 0, false) THEN 'ENCONTRADO' ELSE 'NAO_ENCONTRADO' END AS status
       FROM mln),
clm AS (SELECT *, CASE WHEN status = 'ERRO' THEN coalesce(error, 'no-response')
                       WHEN status = 'ENCONTRADO' THEN 'Encontrado(s) ' || CAST(n AS VARCHAR) || ' registro(s) na API'
                       ELSE 'Nenhum registro encontrado na API' END AS message
        FROM cl),
e AS (SELECT member_id, regexp_replace(coalesce(cpf, ''), '[^0-9]', '', 'g') AS c, substr(name, 1, 100) AS name FROM elig WHERE regexp_matches(cpf, '[0-9]'))
SELECT e.member_id, e.c AS cpf, e.name, coalesce(clm.status, 'ERRO') AS status, clm.http_status,
       CASE WHEN clm.status IS NULL THEN 'no-response' ELSE clm.message END AS message
FROM e LEFT JOIN clm ON clm.key = e.c
