WITH cand AS (
    SELECT person_id, nullif(coalesce(area_code, '') || coalesce(number, ''), '') AS contact,
           CAST(CASE phone_type WHEN 'E' THEN 8 WHEN 'R' THEN 1 WHEN 'C' THEN 1 WHEN 'W' THEN 10 END AS INTEGER) AS contact_type,
           1 AS priority
    FROM person_phone WHERE is_primary = 'S'
    UNION ALL
    SELECT person_id, email, CAST(50 AS INTEGER), 2 FROM person_email WHERE is_primary = 'S'),
r AS (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY priority, contact NULLS LAST, contact_type NULLS LAST) AS rn FROM cand)
SELECT person_id, contact, contact_type FROM r WHERE rn = 1
