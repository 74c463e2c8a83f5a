SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, order_status AS raw_value,
       upper(substr(trim(coalesce(order_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 1, 1))
       || lower(substr(trim(coalesce(order_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 2)) AS cleaned,
       count(*) AS occurrences
FROM shop_orders GROUP BY order_status
UNION ALL
SELECT 'order_changes' AS table_name, 'order_status' AS column_name, order_status AS raw_value,
       upper(substr(trim(coalesce(order_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 1, 1))
       || lower(substr(trim(coalesce(order_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 2)) AS cleaned,
       count(*) AS occurrences
FROM order_changes GROUP BY order_status
UNION ALL
SELECT 'payments' AS table_name, 'payment_method' AS column_name, payment_method AS raw_value,
       upper(substr(trim(coalesce(payment_method, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 1, 1))
       || lower(substr(trim(coalesce(payment_method, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 2)) AS cleaned,
       count(*) AS occurrences
FROM payments GROUP BY payment_method
UNION ALL
SELECT 'payments' AS table_name, 'payment_status' AS column_name, payment_status AS raw_value,
       upper(substr(trim(coalesce(payment_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 1, 1))
       || lower(substr(trim(coalesce(payment_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 2)) AS cleaned,
       count(*) AS occurrences
FROM payments GROUP BY payment_status
UNION ALL
SELECT 'shipping' AS table_name, 'courier_name' AS column_name, courier_name AS raw_value,
       upper(substr(trim(coalesce(courier_name, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 1, 1))
       || lower(substr(trim(coalesce(courier_name, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 2)) AS cleaned,
       count(*) AS occurrences
FROM shipping GROUP BY courier_name
UNION ALL
SELECT 'shipping' AS table_name, 'shipping_status' AS column_name, shipping_status AS raw_value,
       upper(substr(trim(coalesce(shipping_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 1, 1))
       || lower(substr(trim(coalesce(shipping_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 2)) AS cleaned,
       count(*) AS occurrences
FROM shipping GROUP BY shipping_status
UNION ALL
SELECT 'categories' AS table_name, 'category_name' AS column_name, category_name AS raw_value,
       upper(substr(trim(coalesce(category_name, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 1, 1))
       || lower(substr(trim(coalesce(category_name, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 2)) AS cleaned,
       count(*) AS occurrences
FROM categories GROUP BY category_name
