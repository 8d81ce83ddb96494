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
fd AS (SELECT DISTINCT key, http_status, body, error FROM partner_response WHERE kind = 'family_delivery'),
fx AS (SELECT h.*, fd.http_status, fd.body, fd.error, CASE WHEN json_valid(fd.body) THEN CAST(fd.body AS JSON) END AS j
       FROM holders h LEFT JOIN fd ON fd.key = CAST(h.family_id AS VARCHAR)
       WHERE h.holder_member_id IS NOT NULL),
routes AS (
    SELECT family_id, holder_member_id, source, backfill_department_id,
           CASE WHEN coalesce(http_status BETWEEN 200 AND 299, false) THEN 'OK_VIDA' ELSE 'ERRO_VIDA' END AS status, http_status,
           coalesce(contains(json_extract_string(j, '$.resultMessage'), 'Titular já cadastrado'), false)
             OR coalesce(json_type(j, '$.resultCode') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                         AND TRY_CAST(json_extract_string(j, '$.resultCode') AS DOUBLE) = 3, false) AS to_dependents,
           coalesce(nullif(json_extract_string(j, '$.resultMessage'), ''), nullif(json_extract_string(j, '$.message'), ''),
                    CASE WHEN coalesce(http_status BETWEEN 200 AND 299, false) THEN body ELSE error END) AS message
    FROM fx),
ml AS (SELECT DISTINCT key, http_status, body, error FROM partner_response WHERE kind = 'member_lookup'),
reg AS (SELECT key AS cpf,
               CASE WHEN coalesce(http_status BETWEEN 200 AND 299, false) AND json_type(CASE WHEN json_valid(body) THEN CAST(body AS JSON) END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(body) THEN CAST(body AS JSON) END) > 0
                    THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(body) THEN CAST(body AS JSON) END, '$[0].matricula_contrato_familia') AS BIGINT) END AS registration_id
        FROM ml),
kf AS (SELECT r.family_id, r.holder_member_id, reg.registration_id
       FROM routes r JOIN plan_member hm ON hm.member_id = r.holder_member_id
       JOIN reg ON reg.cpf = regexp_replace(coalesce(hm.cpf, ''), '[^0-9]', '', 'g')
       WHERE r.to_dependents AND regexp_replace(coalesce(hm.cpf, ''), '[^0-9]', '', 'g') <> '' AND reg.registration_id IS NOT NULL),
deps AS (SELECT e.member_id, e.family_id, kf.holder_member_id, kf.registration_id
         FROM elig e JOIN kf ON kf.family_id = e.family_id
         WHERE e.member_type IS DISTINCT FROM 'T'),
dd AS (SELECT DISTINCT key, http_status, body, error FROM partner_response WHERE kind = 'dependent_delivery'),
dx AS (SELECT d.*, dd.http_status, dd.body, dd.error, CASE WHEN json_valid(dd.body) THEN CAST(dd.body AS JSON) END AS j
       FROM deps d LEFT JOIN dd ON dd.key = CAST(d.member_id AS VARCHAR)),
depstatus AS (
    SELECT member_id, family_id,
           CASE WHEN coalesce(http_status BETWEEN 200 AND 299, false) THEN 'OK_DEP' ELSE 'ERRO_DEP' END AS status, http_status,
           coalesce(nullif(json_extract_string(j, '$.mensagem'), ''), nullif(json_extract_string(j, '$.message'), ''),
                    CASE WHEN coalesce(http_status BETWEEN 200 AND 299, false) THEN body ELSE error END) AS message
    FROM dx),
famdept AS (SELECT r.family_id, r.holder_member_id, r.status, r.http_status, r.message,
                   CASE WHEN r.source = 'selected' THEN he.department_id ELSE r.backfill_department_id END AS department_id
            FROM routes r LEFT JOIN elig he ON he.member_id = r.holder_member_id),
rowsx AS (SELECT holder_member_id AS member_id, 'family' AS kind, department_id, status, http_status, message FROM famdept
          UNION ALL
          SELECT d.member_id, 'dependent', f.department_id, d.status, d.http_status, d.message
          FROM depstatus d LEFT JOIN famdept f ON f.family_id = d.family_id)
SELECT x.member_id, x.kind, coalesce(CAST(x.department_id AS VARCHAR), '') AS department,
       coalesce(substr(regexp_replace(coalesce(m.cpf, ''), '[^0-9]', '', 'g'), 1, 11), '') AS cpf, coalesce(substr(m.name, 1, 100), '') AS name,
       x.status, x.http_status, substr(x.message, 1, 4000) AS message
FROM rowsx x LEFT JOIN plan_member m ON m.member_id = x.member_id
