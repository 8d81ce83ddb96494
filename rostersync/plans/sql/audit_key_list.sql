WITH ml AS (SELECT DISTINCT key, http_status, body, error FROM partner_response WHERE kind = 'member_lookup'),
mlj AS (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM ml),
mln AS (SELECT *, CASE WHEN json_type(j) = 'ARRAY' THEN json_array_length(j) END AS n FROM mlj),
cl AS (SELECT key, http_status, body, error, n,
              CASE WHEN NOT coalesce(http_status BETWEEN 200 AND 299, false) THEN 'ERRO'
                   WHEN coalesce(n > 0, false) THEN 'ENCONTRADO' ELSE 'NAO_ENCONTRADO' END AS status
       FROM mln),
clm AS (SELECT *, CASE WHEN status = 'ERRO' THEN coalesce(error, '')
                       WHEN status = 'ENCONTRADO' THEN 'Encontrado(s) ' || CAST(n AS VARCHAR) || ' registro(s) na API'
                       ELSE 'Nenhum registro encontrado na API' END AS message
        FROM cl),
k AS (SELECT position, regexp_replace(coalesce(cpf, ''), '[^0-9]', '', 'g') AS c FROM cpf_list WHERE regexp_matches(cpf, '[0-9]')),
o AS (SELECT k.position, k.c AS cpf, coalesce(clm.status, 'ERRO') AS status,
             coalesce(CAST(clm.http_status AS VARCHAR), 'no-response') AS http_text,
             regexp_replace(coalesce(clm.message, ''), '[\r\n;]+', ' ', 'g') AS message
      FROM k LEFT JOIN clm ON clm.key = k.c)
SELECT position, cpf, status, http_text, message, cpf || ';' || status || ';' || http_text || ';' || message AS line
FROM o ORDER BY position
