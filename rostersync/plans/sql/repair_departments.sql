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
a AS (SELECT *,
             CASE WHEN NOT answered THEN 'ERRO'
                  WHEN rid_missing OR remote_tax = '' OR remote_tax <> k THEN 'IGNORADO'
                  WHEN department_id IS NOT NULL AND department_id <> 0
                       AND CAST(department_id AS VARCHAR) = remote_id THEN 'INALTERADO'
                  WHEN TRY_CAST(remote_id AS BIGINT) IS NULL THEN 'ERRO'
                  ELSE 'ATUALIZADO' END AS action
      FROM z),
repair AS (SELECT tax_id, action, department_id AS id_before,
                  CASE WHEN action = 'ATUALIZADO' THEN TRY_CAST(remote_id AS BIGINT) END AS id_after, k
           FROM a)
SELECT tax_id, action, id_before, id_after FROM repair
