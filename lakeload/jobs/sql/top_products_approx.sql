WITH n AS (SELECT count(*) AS total FROM order_items)
SELECT product_id, CAST(count(*) AS DOUBLE) AS lines, count(*) / (SELECT total FROM n) AS share
FROM order_items GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT total FROM n)
