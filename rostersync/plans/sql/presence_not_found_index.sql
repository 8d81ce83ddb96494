SELECT CAST(cpf AS BIGINT) AS cpf_number, member_id, count(*) AS checks
FROM presence_log
WHERE status = 'NAO_ENCONTRADO' AND member_id IS NOT NULL AND regexp_full_match(cpf, '[0-9]+')
GROUP BY 1, 2
