WITH m AS (SELECT tax_id, department_id, regexp_replace(coalesce(tax_id, ''), '[^0-9]', '', 'g') AS k FROM department_map WHERE regexp_matches(tax_id, '[0-9]')),
lk AS (SELECT DISTINCT key, http_status, body FROM partner_response WHERE kind = 'department_lookup'),
x AS (SELECT m.*, lk.http_status, CASE WHEN json_valid(lk.body) THEN CAST(lk.body AS JSON) END AS j FROM m LEFT JOIN lk ON lk.key = m.k),
y AS (SELECT *,
             coalesce(http_status BETWEEN 200 AND 299, false) AND coalesce(json_type(j) <> 'NULL', true) AS answered,
             coalesce(json_extract_string(j, '$.depId'), json_extract_string(j, '$.depid'),
                      json_extract_string(j, '$.DepId')) AS remote_id,
             CASE WHEN json_extract_string(j, '$.depId') IS NOT NULL THEN json_type(j, '$.depId')
                  WHEN json_extract_string(j, '$.depid') IS NOT NULL THEN json_type(j, '$.depid')
                  WHEN json_extract_string(j, '$.DepId') IS NOT NULL THEN json_type(j, '$.DepId') END AS rid_type,
             regexp_replace(coalesce(coalesce(json_extract_string(j, '$.CNPJ'), json_extract_string(j, '$.cnpj'), json_extract_string(j, '$.nr_cgc'), json_extract_string(j, '$.NR_CGC')), ''), '[^0-9]', '', 'g') AS remote_tax
      FROM x),
z AS (SELECT *, remote_id IS NULL OR remote_id = ''
                OR (coalesce(rid_type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) AND TRY_CAST(remote_id AS DOUBLE) = 0) AS rid_missing
      FROM y),
verify AS (
    SELECT tax_id, department_id AS local_id,
           CASE WHEN answered THEN remote_id END AS remote_id,
           CASE WHEN answered THEN remote_tax END AS remote_tax,
           CASE WHEN NOT answered THEN 'ERRO_API'
                WHEN rid_missing AND remote_tax = '' THEN 'SEM_DADOS_API'
                WHEN remote_tax <> k OR coalesce(CAST(department_id AS VARCHAR) <> remote_id, false)
                     OR department_id IS NULL THEN 'DIVERGENCIA'
                ELSE 'OK' END AS class,
           CASE WHEN answered AND NOT (rid_missing AND remote_tax = '') THEN remote_tax <> k END AS tax_differs,
           CASE WHEN answered AND NOT (rid_missing AND remote_tax = '')
                THEN coalesce(CAST(department_id AS VARCHAR) <> remote_id, false) END AS id_differs,
           CASE WHEN answered AND NOT (rid_missing AND remote_tax = '') THEN department_id IS NULL END AS local_id_missing
    FROM z)
SELECT (SELECT count(*) FROM department_map) AS total_local,
       count(*) FILTER (WHERE class = 'OK') AS total_ok,
       count(*) FILTER (WHERE class IN ('DIVERGENCIA', 'SEM_DADOS_API')) AS total_inconsistent,
       count(*) FILTER (WHERE class = 'ERRO_API') AS total_api_errors
FROM verify
