WITH ml AS (SELECT DISTINCT key, http_status, body, error FROM partner_response WHERE kind = 'member_lookup'),
mlj AS (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM ml),
mln AS (SELECT *, CASE WHEN json_type(j) = 'ARRAY' THEN json_array_length(j) END AS n FROM mlj),
cl AS (SELECT key, http_status, body, error, n,
              CASE WHEN NOT coalesce(http_status BETWEEN 200 AND 299, false) THEN 'ERRO'
                   WHEN coalesce(n > 0, false) THEN 'ENCONTRADO' ELSE 'NAO_ENCONTRADO' END AS status
       FROM mln),
clm AS (SELECT *, CASE WHEN status = 'ERRO' THEN coalesce(error, NULL)
                       WHEN status = 'ENCONTRADO' THEN 'Encontrado(s) ' || CAST(n AS VARCHAR) || ' registro(s) na API'
                       ELSE 'Nenhum registro encontrado na API' END AS message
        FROM cl)
SELECT key AS cpf, status, http_status, CAST(CASE WHEN status = 'ENCONTRADO' THEN n ELSE 0 END AS INTEGER) AS found_count, message
FROM clm
