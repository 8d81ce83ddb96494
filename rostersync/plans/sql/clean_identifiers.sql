SELECT company_id, cnpj_digits, caepf_digits,
       CASE WHEN cnpj_digits <> '' THEN cnpj_digits ELSE caepf_digits END AS tax_digits
FROM (SELECT company_id, regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g') AS cnpj_digits, regexp_replace(coalesce(caepf, ''), '[^0-9]', '', 'g') AS caepf_digits FROM company)
