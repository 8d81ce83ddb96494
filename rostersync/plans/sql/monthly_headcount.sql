WITH months AS (SELECT CAST(m AS DATE) AS month, m + INTERVAL 1 MONTH AS e
                FROM (SELECT unnest(generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS m)),
c AS (SELECT DISTINCT k.company_id, a.member_id, m.month
      FROM member_addon a JOIN plan_member p USING (member_id) JOIN contract k USING (contract_id)
      JOIN months m ON a.started_at < m.e AND (a.cancelled_at IS NULL OR a.cancelled_at >= m.e)
      WHERE a.product_id BETWEEN 301000101 AND 301000105 AND a.started_at IS NOT NULL),
e AS (SELECT company_id, month, 1 AS covered, CASE WHEN (company_id, member_id, CAST(month - INTERVAL 1 MONTH AS DATE)) NOT IN (SELECT company_id, member_id, month FROM c) THEN 1 ELSE 0 END AS joined, 0 AS left_plan FROM c
      UNION ALL
      SELECT company_id, CAST(month + INTERVAL 1 MONTH AS DATE), 0, 0, 1 FROM c
      WHERE month < DATE '2025-12-01' AND (company_id, member_id, CAST(month + INTERVAL 1 MONTH AS DATE)) NOT IN (SELECT company_id, member_id, month FROM c))
SELECT company_id, month, sum(covered) AS covered, sum(joined) AS joined, sum(left_plan) AS left_plan FROM e GROUP BY company_id, month
