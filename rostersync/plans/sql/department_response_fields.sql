WITH r AS (SELECT DISTINCT kind, key, http_status, body FROM partner_response
           WHERE kind IN ('department_create', 'department_lookup')),
x AS (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM r),
s AS (SELECT *, CASE WHEN body IS NULL THEN 'null' WHEN j IS NULL THEN 'other'
                     WHEN json_type(j) = 'OBJECT' THEN 'object' WHEN json_type(j) = 'ARRAY' THEN 'array'
                     WHEN json_type(j) = 'NULL' THEN 'null' ELSE 'other' END AS body_shape
      FROM x)
SELECT kind, key, http_status, body_shape,
       CASE WHEN body_shape = 'object' THEN coalesce(json_extract_string(j, '$.depid'), json_extract_string(j, '$.depId'), json_extract_string(j, '$.DepId')) END AS id_sync,
       CASE WHEN body_shape = 'object' THEN coalesce(json_extract_string(j, '$.depId'), json_extract_string(j, '$.depid'), json_extract_string(j, '$.DepId')) END AS id_check,
       CASE WHEN body_shape = 'object' THEN coalesce(json_extract_string(j, '$.CNPJ'), json_extract_string(j, '$.cnpj'), json_extract_string(j, '$.nr_cgc'), json_extract_string(j, '$.NR_CGC')) END AS remote_tax
FROM s
