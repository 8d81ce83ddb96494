SELECT member_id, product_id, started_at, count(*) AS copies
FROM member_addon WHERE product_id BETWEEN 301000101 AND 301000105 AND cancelled_at IS NULL
GROUP BY member_id, product_id, started_at
