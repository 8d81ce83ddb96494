WITH comp AS (SELECT company_id, nullif(name, '') AS name, nullif(cnpj, '') AS cnpj, nullif(caepf, '') AS caepf, status FROM company),
dm AS (SELECT nullif(tax_id, '') AS tax_id, department_id FROM department_map),
cd AS (
    SELECT co.company_id,
           CASE WHEN bool_or(dm.tax_id = co.cnpj) THEN 'cnpj' ELSE 'caepf' END AS matched_by,
           CASE WHEN bool_or(dm.tax_id = co.cnpj)
                THEN min(dm.department_id) FILTER (WHERE dm.tax_id = co.cnpj)
                ELSE min(dm.department_id) FILTER (WHERE dm.tax_id = co.caepf) END AS department_id
    FROM comp co JOIN dm ON (dm.tax_id = co.cnpj OR dm.tax_id = co.caepf)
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
    WHERE m.status = 'A'
      AND m.member_id NOT IN (SELECT member_id FROM presence_log WHERE status = 'ENCONTRADO')),
fam AS (SELECT family_id, min(CASE WHEN member_type = 'T' THEN member_id END) AS sel FROM elig GROUP BY family_id),
bf AS (SELECT m.member_id, cd.department_id
       FROM plan_member m JOIN contract c ON c.contract_id = m.contract_id JOIN cd ON cd.company_id = c.company_id
       WHERE m.status = 'A' AND m.member_type = 'T'),
holders AS (
    SELECT fam.family_id,
           CASE WHEN sel IS NOT NULL THEN sel WHEN bf.member_id IS NOT NULL THEN fam.family_id END AS holder_member_id,
           CASE WHEN sel IS NOT NULL THEN 'selected' WHEN bf.member_id IS NOT NULL THEN 'backfilled' END AS source,
           CASE WHEN sel IS NULL THEN bf.department_id END AS backfill_department_id
    FROM fam LEFT JOIN bf ON bf.member_id = fam.family_id),
cnt AS (SELECT family_id, count(*) AS member_count FROM elig GROUP BY family_id)
SELECT h.family_id, cnt.member_count,
       CASE WHEN m.member_id IS NULL THEN 'holder_missing'
            WHEN m.status IS DISTINCT FROM 'A' THEN 'holder_inactive'
            WHEN m.member_type IS DISTINCT FROM 'T' THEN 'holder_not_typed'
            ELSE 'holder_unmapped' END AS reason
FROM holders h JOIN cnt ON cnt.family_id = h.family_id
LEFT JOIN plan_member m ON m.member_id = h.family_id
WHERE h.holder_member_id IS NULL
