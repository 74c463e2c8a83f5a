WITH existing AS (
    SELECT order_id, row_number() OVER (ORDER BY order_id) AS order_key FROM shop_orders
),
arrivals AS (
    SELECT order_id, min(captured_at) AS first_captured_at FROM order_changes
    WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
    GROUP BY order_id
)
SELECT order_id, order_key FROM existing
UNION ALL
SELECT order_id, (SELECT count(*) FROM shop_orders) + row_number() OVER (ORDER BY first_captured_at, order_id)
FROM arrivals
