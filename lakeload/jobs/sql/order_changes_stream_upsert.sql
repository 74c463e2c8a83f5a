WITH latest AS (
    SELECT order_id, user_id, address_id, order_date, total_amount, order_status, updated_at, captured_at
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY captured_at DESC) AS rn FROM order_changes)
    WHERE rn = 1
)
SELECT * FROM latest
UNION ALL
SELECT order_id, user_id, address_id, order_date, total_amount, order_status, updated_at, CAST(NULL AS TIMESTAMP)
FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM latest)
