WITH k AS (SELECT regexp_replace(coalesce(cpf, ''), '[^0-9]', '', 'g') AS key, count(*) AS list_hits FROM cpf_list WHERE regexp_matches(cpf, '[0-9]') GROUP BY 1)
SELECT m.member_id, k.key AS cpf, m.status, k.list_hits
FROM plan_member m JOIN k ON k.key = regexp_replace(coalesce(m.cpf, ''), '[^0-9]', '', 'g')
