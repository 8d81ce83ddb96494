WITH keys AS (SELECT DISTINCT k AS postal_code
              FROM (SELECT regexp_replace(coalesce(postal_code, ''), '[^0-9]', '', 'g') AS k FROM contract UNION ALL SELECT regexp_replace(coalesce(postal_code, ''), '[^0-9]', '', 'g') FROM person_address)
              WHERE k <> ''),
r AS (SELECT DISTINCT key, http_status, body, error FROM partner_response WHERE kind = 'postal'),
x AS (SELECT keys.postal_code, r.http_status, CASE WHEN json_valid(r.body) THEN CAST(r.body AS JSON) END AS j FROM keys LEFT JOIN r ON r.key = keys.postal_code),
y AS (SELECT *, coalesce(http_status BETWEEN 200 AND 299, false) AND coalesce(json_type(j) = 'OBJECT', false)
                AND coalesce(json_type(j, '$.codigo') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND TRY_CAST(json_extract_string(j, '$.codigo') AS DOUBLE) = 1, false)
                AND coalesce(json_type(j, '$.dados') <> 'NULL', false) AS resolved
      FROM x)
SELECT postal_code, resolved,
       CASE WHEN resolved THEN TRY_CAST(json_extract_string(j, '$.dados.IdTipoLogradouro') AS INTEGER) END AS street_type_id,
       CASE WHEN resolved THEN json_extract_string(j, '$.dados.Logradouro') END AS street,
       CASE WHEN resolved THEN TRY_CAST(json_extract_string(j, '$.dados.IdBairro') AS INTEGER) END AS district_id,
       CASE WHEN resolved THEN TRY_CAST(json_extract_string(j, '$.dados.IdMunicipio') AS INTEGER) END AS city_id,
       CASE WHEN resolved THEN TRY_CAST(json_extract_string(j, '$.dados.IdUf') AS INTEGER) END AS state_id,
       CASE WHEN resolved THEN json_extract_string(j, '$.dados.Uf') END AS state
FROM y
