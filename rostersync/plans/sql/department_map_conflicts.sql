SELECT tax_digits, rows, raw_forms, distinct_ids, null_ids, distinct_ids > 1 AS conflicting
FROM (SELECT regexp_replace(coalesce(tax_id, ''), '[^0-9]', '', 'g') AS tax_digits, count(*) AS rows, count(DISTINCT tax_id) AS raw_forms,
             count(DISTINCT department_id) AS distinct_ids, count(*) FILTER (WHERE department_id IS NULL) AS null_ids
      FROM department_map WHERE regexp_matches(tax_id, '[0-9]') GROUP BY 1)
WHERE rows >= 2
