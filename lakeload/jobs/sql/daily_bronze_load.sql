SELECT 'users' AS table_name, 'refresh' AS mode, (SELECT count(*) FROM shop_users) AS row_count
UNION ALL SELECT 'user_addresses', 'refresh', (SELECT count(*) FROM user_addresses)
UNION ALL SELECT 'brands', 'refresh', (SELECT count(*) FROM brands)
UNION ALL SELECT 'categories', 'refresh', (SELECT count(*) FROM categories)
UNION ALL SELECT 'products', 'refresh', (SELECT count(*) FROM products)
UNION ALL SELECT 'orders', 'refresh', (SELECT count(*) FROM shop_orders)
UNION ALL SELECT 'order_items', 'refresh', (SELECT count(*) FROM order_items)
UNION ALL SELECT 'payments', 'refresh', (SELECT count(*) FROM payments)
UNION ALL SELECT 'shipping', 'refresh', (SELECT count(*) FROM shipping)
