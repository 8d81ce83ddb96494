SELECT member_id, contract_id, person_id, holder_id, nullif(cpf, '') AS cpf
FROM plan_member WHERE status = 'A' AND member_type = 'T'
