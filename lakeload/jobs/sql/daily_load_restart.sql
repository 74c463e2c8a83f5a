WITH day_images AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY captured_at DESC) AS rn
        FROM order_changes
        WHERE captured_at >= TIMESTAMP '2026-03-28 00:00:00' AND captured_at < TIMESTAMP '2026-03-29 00:00:00'
    ) WHERE rn = 1
),
order_batch AS (
    SELECT * FROM day_images WHERE updated_at >= TIMESTAMP '2026-03-27 00:00:00'
),
advanced_orders AS (
    SELECT b.order_id FROM order_batch b JOIN shop_orders o ON b.order_id = o.order_id
    WHERE o.updated_at IS NOT NULL AND b.updated_at > o.updated_at
),
advanced_parent AS (
    SELECT d.order_id FROM day_images d JOIN shop_orders o ON d.order_id = o.order_id
    WHERE d.updated_at >= TIMESTAMP '2026-03-27 00:00:00' AND o.updated_at IS NOT NULL AND d.updated_at > o.updated_at
),
bronze_orders AS (
    SELECT (SELECT count(*) FROM shop_orders)
         + (SELECT count(*) FROM order_batch WHERE order_id NOT IN (SELECT order_id FROM shop_orders)) AS n
)
SELECT 'bronze' AS layer, 'users' AS table_name, (SELECT count(*) FROM shop_users) AS row_count
UNION ALL SELECT 'bronze', 'user_addresses', (SELECT count(*) FROM user_addresses)
UNION ALL SELECT 'bronze', 'brands', (SELECT count(*) FROM brands)
UNION ALL SELECT 'bronze', 'categories', (SELECT count(*) FROM categories)
UNION ALL SELECT 'bronze', 'products', (SELECT count(*) FROM products)
UNION ALL SELECT 'bronze', 'orders', (SELECT n FROM bronze_orders)
UNION ALL SELECT 'bronze', 'order_items', (SELECT count(*) FROM order_items)
UNION ALL SELECT 'bronze', 'payments', (SELECT count(*) FROM payments)
UNION ALL SELECT 'bronze', 'shipping', (SELECT count(*) FROM shipping)
UNION ALL SELECT 'silver', 'fact_orders', (SELECT n FROM bronze_orders) + (SELECT count(*) FROM advanced_orders)
UNION ALL SELECT 'silver', 'fact_order_items',
    (SELECT count(*) FROM order_items) + (SELECT count(*) FROM order_items WHERE order_id IN (SELECT order_id FROM advanced_parent))
UNION ALL SELECT 'silver', 'fact_shipping',
    (SELECT count(*) FROM shipping) + (SELECT count(*) FROM shipping WHERE order_id IN (SELECT order_id FROM advanced_parent))
