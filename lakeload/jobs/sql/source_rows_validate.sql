SELECT DISTINCT 'shop_users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, 'null_key' AS rule FROM shop_users WHERE user_id IS NULL
UNION ALL
SELECT 'shop_users', CAST(user_id AS VARCHAR), 'repeated_key' FROM shop_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'shop_users', CAST(user_id AS VARCHAR), 'too_long:email' FROM shop_users WHERE length(email) > 255
UNION ALL
SELECT DISTINCT 'shop_users', CAST(user_id AS VARCHAR), 'too_long:password_hash' FROM shop_users WHERE length(password_hash) > 255
UNION ALL
SELECT DISTINCT 'shop_users', CAST(user_id AS VARCHAR), 'too_long:phone_number' FROM shop_users WHERE length(phone_number) > 50
UNION ALL
SELECT DISTINCT 'user_addresses' AS table_name, CAST(address_id AS VARCHAR) AS key_value, 'null_key' AS rule FROM user_addresses WHERE address_id IS NULL
UNION ALL
SELECT 'user_addresses', CAST(address_id AS VARCHAR), 'repeated_key' FROM user_addresses WHERE address_id IS NOT NULL GROUP BY address_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'user_addresses', CAST(address_id AS VARCHAR), 'too_long:province' FROM user_addresses WHERE length(province) > 100
UNION ALL
SELECT DISTINCT 'user_addresses', CAST(address_id AS VARCHAR), 'too_long:city' FROM user_addresses WHERE length(city) > 100
UNION ALL
SELECT DISTINCT 'user_addresses', CAST(address_id AS VARCHAR), 'too_long:postal_code' FROM user_addresses WHERE length(postal_code) > 20
UNION ALL
SELECT DISTINCT 'brands' AS table_name, CAST(brand_id AS VARCHAR) AS key_value, 'null_key' AS rule FROM brands WHERE brand_id IS NULL
UNION ALL
SELECT 'brands', CAST(brand_id AS VARCHAR), 'repeated_key' FROM brands WHERE brand_id IS NOT NULL GROUP BY brand_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'brands', CAST(brand_id AS VARCHAR), 'too_long:brand_name' FROM brands WHERE length(brand_name) > 100
UNION ALL
SELECT DISTINCT 'brands', CAST(brand_id AS VARCHAR), 'too_long:country_of_origin' FROM brands WHERE length(country_of_origin) > 100
UNION ALL
SELECT DISTINCT 'categories' AS table_name, CAST(category_id AS VARCHAR) AS key_value, 'null_key' AS rule FROM categories WHERE category_id IS NULL
UNION ALL
SELECT 'categories', CAST(category_id AS VARCHAR), 'repeated_key' FROM categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'categories', CAST(category_id AS VARCHAR), 'too_long:category_name' FROM categories WHERE length(category_name) > 100
UNION ALL
SELECT DISTINCT 'products' AS table_name, CAST(product_id AS VARCHAR) AS key_value, 'null_key' AS rule FROM products WHERE product_id IS NULL
UNION ALL
SELECT 'products', CAST(product_id AS VARCHAR), 'repeated_key' FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'products', CAST(product_id AS VARCHAR), 'too_long:product_name' FROM products WHERE length(product_name) > 255
UNION ALL
SELECT DISTINCT 'shop_orders' AS table_name, CAST(order_id AS VARCHAR) AS key_value, 'null_key' AS rule FROM shop_orders WHERE order_id IS NULL
UNION ALL
SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'repeated_key' FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'shop_orders', CAST(order_id AS VARCHAR), 'too_long:order_id' FROM shop_orders WHERE length(order_id) > 50
UNION ALL
SELECT DISTINCT 'shop_orders', CAST(order_id AS VARCHAR), 'too_long:order_status' FROM shop_orders WHERE length(order_status) > 50
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, CAST(item_id AS VARCHAR) AS key_value, 'null_key' AS rule FROM order_items WHERE item_id IS NULL
UNION ALL
SELECT 'order_items', CAST(item_id AS VARCHAR), 'repeated_key' FROM order_items WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'order_items', CAST(item_id AS VARCHAR), 'too_long:order_id' FROM order_items WHERE length(order_id) > 50
UNION ALL
SELECT DISTINCT 'payments' AS table_name, CAST(payment_id AS VARCHAR) AS key_value, 'null_key' AS rule FROM payments WHERE payment_id IS NULL
UNION ALL
SELECT 'payments', CAST(payment_id AS VARCHAR), 'repeated_key' FROM payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'payments', CAST(payment_id AS VARCHAR), 'too_long:order_id' FROM payments WHERE length(order_id) > 50
UNION ALL
SELECT DISTINCT 'payments', CAST(payment_id AS VARCHAR), 'too_long:payment_method' FROM payments WHERE length(payment_method) > 50
UNION ALL
SELECT DISTINCT 'payments', CAST(payment_id AS VARCHAR), 'too_long:payment_status' FROM payments WHERE length(payment_status) > 50
UNION ALL
SELECT DISTINCT 'shipping' AS table_name, CAST(shipping_id AS VARCHAR) AS key_value, 'null_key' AS rule FROM shipping WHERE shipping_id IS NULL
UNION ALL
SELECT 'shipping', CAST(shipping_id AS VARCHAR), 'repeated_key' FROM shipping WHERE shipping_id IS NOT NULL GROUP BY shipping_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'shipping', CAST(shipping_id AS VARCHAR), 'too_long:order_id' FROM shipping WHERE length(order_id) > 50
UNION ALL
SELECT DISTINCT 'shipping', CAST(shipping_id AS VARCHAR), 'too_long:courier_name' FROM shipping WHERE length(courier_name) > 50
UNION ALL
SELECT DISTINCT 'shipping', CAST(shipping_id AS VARCHAR), 'too_long:tracking_number' FROM shipping WHERE length(tracking_number) > 100
UNION ALL
SELECT DISTINCT 'shipping', CAST(shipping_id AS VARCHAR), 'too_long:shipping_status' FROM shipping WHERE length(shipping_status) > 50
