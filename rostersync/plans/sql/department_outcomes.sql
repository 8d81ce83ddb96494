WITH comp AS (SELECT company_id, nullif(name, '') AS name, nullif(cnpj, '') AS cnpj, nullif(caepf, '') AS caepf, status FROM company),
q AS (SELECT * FROM comp
      WHERE status = 'A' AND coalesce(cnpj, caepf) IS NOT NULL
        AND EXISTS (SELECT 1 FROM contract c WHERE c.company_id = comp.company_id AND c.nature = '3')),
g AS (SELECT coalesce(cnpj, caepf) AS tax_id, min(name) AS name,
             CAST(max(CASE WHEN cnpj IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS is_caepf
      FROM q GROUP BY 1),
pending AS (SELECT * FROM g WHERE NOT EXISTS (SELECT 1 FROM department_map d WHERE d.tax_id = g.tax_id)),
p AS (SELECT tax_id, name, regexp_replace(coalesce(tax_id, ''), '[^0-9]', '', 'g') AS k FROM pending WHERE regexp_matches(tax_id, '[0-9]')),
cr AS (SELECT DISTINCT key, http_status, body, error FROM partner_response WHERE kind = 'department_create'),
lk AS (SELECT DISTINCT key, http_status, body, error FROM partner_response WHERE kind = 'department_lookup'),
x AS (SELECT p.*, cr.http_status AS ps, cr.body AS pb, cr.error AS pe, CASE WHEN json_valid(cr.body) THEN CAST(cr.body AS JSON) END AS pj,
             lk.http_status AS gs, lk.body AS gb, lk.error AS ge, CASE WHEN json_valid(lk.body) THEN CAST(lk.body AS JSON) END AS gj
      FROM p LEFT JOIN cr ON cr.key = p.k LEFT JOIN lk ON lk.key = p.k),
y AS (SELECT *,
             TRY_CAST(coalesce(json_extract_string(pj, '$.depid'), json_extract_string(pj, '$.depId'),
                               json_extract_string(pj, '$.DepId')) AS BIGINT) AS pid,
             TRY_CAST(coalesce(json_extract_string(gj, '$.depid'), json_extract_string(gj, '$.depId'),
                               json_extract_string(gj, '$.DepId')) AS BIGINT) AS gid,
             coalesce(CASE WHEN json_type(pj) = 'ARRAY' THEN pb END,
                      nullif(json_extract_string(pj, '$.Erro'), ''),
                      nullif(json_extract_string(pj, '$.error'), ''),
                      CASE WHEN pb IS NOT NULL AND coalesce(json_type(pj), '') <> 'NULL' THEN pb END,
                      '""') AS pmsg
      FROM x),
z AS (SELECT *, coalesce(ps BETWEEN 200 AND 299, false) AND pid IS NOT NULL AS post_ok FROM y),
w AS (SELECT *, NOT post_ok AND coalesce(ps = 400, false) AND contains(pmsg, 'Já existe um Departamento cadastrado com esse CNPJ') AS conflict FROM z),
v AS (SELECT *, conflict AND coalesce(gs BETWEEN 200 AND 299, false) AND gid IS NOT NULL AS get_ok FROM w),
sync AS (
    SELECT k, tax_id, name,
           CASE WHEN post_ok OR get_ok THEN 'success' ELSE 'error' END AS outcome,
           CASE WHEN post_ok THEN 'POST' WHEN get_ok THEN 'GET' END AS origin,
           CASE WHEN post_ok THEN pid WHEN get_ok THEN gid END AS department_id,
           CASE WHEN conflict THEN gs ELSE ps END AS http_status,
           CASE WHEN conflict THEN gb ELSE pb END AS api_response,
           CASE WHEN post_ok OR get_ok THEN NULL
                WHEN conflict THEN coalesce(nullif(ge, ''), 'GET não retornou depId')
                ELSE pmsg END AS message
    FROM v)
SELECT k AS tax_id, substr(name, 1, 70) AS name, CASE WHEN outcome = 'success' THEN 'sucesso' ELSE 'erro' END AS folder,
       outcome, origin, department_id, http_status, api_response, message
FROM sync
