WITH ml AS (SELECT DISTINCT key, http_status, body, error FROM partner_response WHERE kind = 'member_lookup')
SELECT key AS cpf,
       CASE WHEN coalesce(http_status BETWEEN 200 AND 299, false) AND json_type(CASE WHEN json_valid(body) THEN CAST(body AS JSON) END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(body) THEN CAST(body AS JSON) END) > 0
            THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(body) THEN CAST(body AS JSON) END, '$[0].matricula_contrato_familia') AS BIGINT) END AS registration_id
FROM ml
