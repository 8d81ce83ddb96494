SELECT member_id, count(*) AS rows, count(DISTINCT product_id) AS products,
       count(*) FILTER (WHERE product_id BETWEEN 301000101 AND 301000105 AND cancelled_at IS NULL) AS live_dental, max(recorded_at) AS last_recorded_at
FROM member_addon a
WHERE NOT EXISTS (SELECT 1 FROM plan_member m WHERE m.member_id = a.member_id)
GROUP BY member_id
