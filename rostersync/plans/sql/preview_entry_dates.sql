WITH comp AS (SELECT company_id, nullif(name, '') AS name, nullif(cnpj, '') AS cnpj, nullif(caepf, '') AS caepf, status FROM company),
dm AS (SELECT nullif(tax_id, '') AS tax_id, department_id FROM department_map),
cd AS (
    SELECT co.company_id,
           CASE WHEN bool_or(dm.tax_id = co.cnpj) THEN 'cnpj' ELSE 'caepf' END AS matched_by,
           CASE WHEN bool_or(dm.tax_id = co.cnpj)
                THEN min(dm.department_id) FILTER (WHERE dm.tax_id = co.cnpj)
                ELSE min(dm.department_id) FILTER (WHERE dm.tax_id = co.caepf) END AS department_id
    FROM comp co JOIN dm ON (dm.tax_id = co.cnpj)
    GROUP BY co.company_id),
addon AS (SELECT member_id, max(started_at) AS addon_started_at FROM member_addon WHERE product_id BETWEEN 301000101 AND 301000105 AND cancelled_at IS NULL GROUP BY member_id),
elig AS (
    SELECT m.member_id, m.holder_id, m.contract_id, c.company_id, m.cpf, m.name, m.member_type,
           cd.department_id, a.addon_started_at, m.person_id,
           CASE WHEN m.holder_id IS NOT NULL AND m.holder_id <> 0 THEN m.holder_id ELSE m.member_id END AS family_id
    FROM plan_member m
    JOIN addon a ON a.member_id = m.member_id
    JOIN contract c ON c.contract_id = m.contract_id
    JOIN cd ON cd.company_id = c.company_id
    WHERE m.status = 'A'),
fam AS (SELECT family_id, min(CASE WHEN member_type = 'T' THEN member_id END) AS sel FROM elig GROUP BY family_id),
bf AS (SELECT m.member_id
       FROM plan_member m JOIN contract c ON c.contract_id = m.contract_id JOIN cd ON cd.company_id = c.company_id
       WHERE m.status = 'A' AND m.member_type = 'T'),
holder_date AS (
    SELECT fam.family_id,
           CASE WHEN sel IS NOT NULL THEN (SELECT max(addon_started_at) FROM addon WHERE addon.member_id = sel)
                WHEN bf.member_id IS NOT NULL
                THEN coalesce((SELECT max(started_at) FROM member_addon x WHERE x.member_id = fam.family_id), TIMESTAMP '2026-01-05 08:00:00')
           END AS d
    FROM fam LEFT JOIN bf ON bf.member_id = fam.family_id)
SELECT member_id, strftime(coalesce(addon_started_at, d), '%Y-%m-%d') AS register_date, strftime(addon_started_at, '%Y%m') AS first_payment
FROM elig JOIN holder_date USING (family_id)
