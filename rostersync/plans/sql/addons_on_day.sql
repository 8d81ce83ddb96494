SELECT member_id, product_id, started_at, cancelled_at, count(*) AS copies
FROM member_addon
WHERE started_at >= TIMESTAMP '2024-03-15 00:00:00' AND started_at < TIMESTAMP '2024-03-16 00:00:00'
GROUP BY member_id, product_id, started_at, cancelled_at
