SELECT 'shop_users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, CAST(NULL AS TIMESTAMP) AS captured_at, count(*) AS occurrences
FROM shop_users GROUP BY user_id HAVING count(*) > 1 OR user_id IS NULL
UNION ALL
SELECT 'user_addresses' AS table_name, CAST(address_id AS VARCHAR) AS key_value, CAST(NULL AS TIMESTAMP) AS captured_at, count(*) AS occurrences
FROM user_addresses GROUP BY address_id HAVING count(*) > 1 OR address_id IS NULL
UNION ALL
SELECT 'brands' AS table_name, CAST(brand_id AS VARCHAR) AS key_value, CAST(NULL AS TIMESTAMP) AS captured_at, count(*) AS occurrences
FROM brands GROUP BY brand_id HAVING count(*) > 1 OR brand_id IS NULL
UNION ALL
SELECT 'categories' AS table_name, CAST(category_id AS VARCHAR) AS key_value, CAST(NULL AS TIMESTAMP) AS captured_at, count(*) AS occurrences
FROM categories GROUP BY category_id HAVING count(*) > 1 OR category_id IS NULL
UNION ALL
SELECT 'products' AS table_name, CAST(product_id AS VARCHAR) AS key_value, CAST(NULL AS TIMESTAMP) AS captured_at, count(*) AS occurrences
FROM products GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
UNION ALL
SELECT 'shop_orders' AS table_name, CAST(order_id AS VARCHAR) AS key_value, CAST(NULL AS TIMESTAMP) AS captured_at, count(*) AS occurrences
FROM shop_orders GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
UNION ALL
SELECT 'order_items' AS table_name, CAST(item_id AS VARCHAR) AS key_value, CAST(NULL AS TIMESTAMP) AS captured_at, count(*) AS occurrences
FROM order_items GROUP BY item_id HAVING count(*) > 1 OR item_id IS NULL
UNION ALL
SELECT 'payments' AS table_name, CAST(payment_id AS VARCHAR) AS key_value, CAST(NULL AS TIMESTAMP) AS captured_at, count(*) AS occurrences
FROM payments GROUP BY payment_id HAVING count(*) > 1 OR payment_id IS NULL
UNION ALL
SELECT 'shipping' AS table_name, CAST(shipping_id AS VARCHAR) AS key_value, CAST(NULL AS TIMESTAMP) AS captured_at, count(*) AS occurrences
FROM shipping GROUP BY shipping_id HAVING count(*) > 1 OR shipping_id IS NULL
UNION ALL
SELECT 'order_changes', order_id, captured_at, count(*)
FROM order_changes WHERE order_id IS NOT NULL AND captured_at IS NOT NULL GROUP BY order_id, captured_at HAVING count(*) > 1
UNION ALL
SELECT 'order_changes', NULL, NULL, count(*)
FROM order_changes WHERE order_id IS NULL OR captured_at IS NULL HAVING count(*) > 0
