WITH chosen AS (
    SELECT order_id FROM shop_orders
    WHERE order_status ILIKE '%pending%'
    ORDER BY order_id
    LIMIT 100
)
SELECT o.order_id, o.user_id, o.address_id, o.order_date, o.total_amount,
       CASE WHEN c.order_id IS NOT NULL THEN 'Completed' ELSE o.order_status END AS order_status,
       CASE WHEN c.order_id IS NOT NULL THEN TIMESTAMP '2026-04-01 00:00:00' ELSE o.updated_at END AS updated_at,
       c.order_id IS NOT NULL AS changed
FROM shop_orders o LEFT JOIN chosen c ON o.order_id = c.order_id
