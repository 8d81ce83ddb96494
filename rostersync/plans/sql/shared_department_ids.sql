-- Department ids mapped to more than one digits-only tax id.
WITH m AS (
    SELECT department_id, regexp_replace(coalesce(tax_id, ''), '[^0-9]', '', 'g') AS tax_digits
    FROM department_map
    WHERE regexp_matches(tax_id, '[0-9]') AND department_id IS NOT NULL
)
SELECT department_id, count(DISTINCT tax_digits) AS tax_ids, count(*) AS rows,
       min(tax_digits) AS first_tax_id, max(tax_digits) AS last_tax_id
FROM m
GROUP BY department_id
HAVING count(DISTINCT tax_digits) > 1
