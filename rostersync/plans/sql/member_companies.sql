SELECT m.member_id, m.contract_id, c.company_id, nullif(c.nature, '') AS nature,
       nullif(co.cnpj, '') AS cnpj, nullif(co.caepf, '') AS caepf
FROM plan_member m JOIN contract c ON c.contract_id = m.contract_id JOIN company co ON co.company_id = c.company_id
