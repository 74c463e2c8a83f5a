SELECT 'shop_users' AS table_name, (SELECT count(*) FROM shop_users) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_users)) AS distinct_rows
UNION ALL
SELECT 'user_addresses' AS table_name, (SELECT count(*) FROM user_addresses) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM user_addresses)) AS distinct_rows
UNION ALL
SELECT 'brands' AS table_name, (SELECT count(*) FROM brands) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM brands)) AS distinct_rows
UNION ALL
SELECT 'categories' AS table_name, (SELECT count(*) FROM categories) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM categories)) AS distinct_rows
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS distinct_rows
UNION ALL
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS distinct_rows
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS distinct_rows
UNION ALL
SELECT 'payments' AS table_name, (SELECT count(*) FROM payments) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS distinct_rows
UNION ALL
SELECT 'shipping' AS table_name, (SELECT count(*) FROM shipping) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM shipping)) AS distinct_rows
UNION ALL
SELECT 'order_changes' AS table_name, (SELECT count(*) FROM order_changes) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_changes)) AS distinct_rows
