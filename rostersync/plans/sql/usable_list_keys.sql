WITH k AS (SELECT position, regexp_replace(coalesce(cpf, ''), '[^0-9]', '', 'g') AS cpf FROM cpf_list WHERE regexp_matches(cpf, '[0-9]'))
SELECT position, cpf, min(position) OVER (PARTITION BY cpf) AS first_position FROM k ORDER BY position
