WITH t(table_name, has_watermark, row_count) AS (
    SELECT 'users', true, (SELECT count(*) FROM shop_users)
    UNION ALL SELECT 'user_addresses', true, (SELECT count(*) FROM user_addresses)
    UNION ALL SELECT 'brands', false, (SELECT count(*) FROM brands)
    UNION ALL SELECT 'categories', false, (SELECT count(*) FROM categories)
    UNION ALL SELECT 'products', false, (SELECT count(*) FROM products)
    UNION ALL SELECT 'orders', true, (SELECT count(*) FROM shop_orders)
    UNION ALL SELECT 'order_items', true, (SELECT count(*) FROM order_items)
    UNION ALL SELECT 'payments', true, (SELECT count(*) FROM payments)
    UNION ALL SELECT 'shipping', true, (SELECT count(*) FROM shipping)
)
SELECT 1 AS run, table_name, 'refresh' AS mode FROM t
UNION ALL
SELECT 2, table_name, CASE WHEN has_watermark AND row_count > 0 THEN 'upsert' ELSE 'refresh' END FROM t
