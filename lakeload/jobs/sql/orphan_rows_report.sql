SELECT 'user_addresses' AS child_table, 'user_id' AS fk_column, CAST(address_id AS VARCHAR) AS child_key, CAST(user_id AS VARCHAR) AS fk_value
FROM user_addresses a WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.user_id = a.user_id)
UNION ALL
SELECT 'shop_orders', 'user_id', order_id, CAST(user_id AS VARCHAR)
FROM shop_orders o WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.user_id = o.user_id)
UNION ALL
SELECT 'shop_orders', 'address_id', order_id, CAST(address_id AS VARCHAR)
FROM shop_orders o WHERE address_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_addresses a WHERE a.address_id = o.address_id)
UNION ALL
SELECT 'products', 'category_id', CAST(product_id AS VARCHAR), CAST(category_id AS VARCHAR)
FROM products p WHERE category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_id = p.category_id)
UNION ALL
SELECT 'products', 'brand_id', CAST(product_id AS VARCHAR), CAST(brand_id AS VARCHAR)
FROM products p WHERE brand_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM brands b WHERE b.brand_id = p.brand_id)
UNION ALL
SELECT 'order_items', 'product_id', CAST(item_id AS VARCHAR), CAST(product_id AS VARCHAR)
FROM order_items i WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
UNION ALL
SELECT 'order_items', 'order_id', CAST(item_id AS VARCHAR), order_id
FROM order_items i WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'payments', 'order_id', CAST(payment_id AS VARCHAR), order_id
FROM payments p WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id)
UNION ALL
SELECT 'shipping', 'order_id', CAST(shipping_id AS VARCHAR), order_id
FROM shipping s WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = s.order_id)
