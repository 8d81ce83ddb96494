SELECT p.product_id, trim(p.name) AS name, p.fee, coalesce(u.live, 0) AS live, coalesce(u.members, 0) AS members
FROM addon_product p
LEFT JOIN (SELECT product_id, count(*) AS live, count(DISTINCT member_id) AS members
           FROM member_addon WHERE product_id BETWEEN 301000101 AND 301000105 AND cancelled_at IS NULL GROUP BY product_id) u ON u.product_id = p.product_id
WHERE p.product_id BETWEEN 301000101 AND 301000105
