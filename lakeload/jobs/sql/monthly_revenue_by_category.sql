WITH done AS (
    SELECT order_id, order_date FROM shop_orders WHERE upper(substr(trim(coalesce(order_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 1, 1)) || lower(substr(trim(coalesce(order_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 2)) = 'Completed' AND order_date IS NOT NULL
),
lines AS (
    SELECT CAST(date_trunc('month', d.order_date) AS DATE) AS month,
           coalesce((SELECT upper(substr(trim(coalesce(c.category_name, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 1, 1)) || lower(substr(trim(coalesce(c.category_name, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 2)) FROM products p JOIN categories c ON c.category_id = p.category_id
                     WHERE p.product_id = i.product_id), 'Unknown') AS category_name,
           i.order_id, i.quantity, CAST(i.quantity AS DECIMAL(38, 2)) * i.unit_price_at_purchase AS amount
    FROM order_items i JOIN done d ON i.order_id = d.order_id
    WHERE i.unit_price_at_purchase IS NOT NULL AND i.quantity IS NOT NULL
)
SELECT month, category_name, CAST(sum(amount) AS DECIMAL(38, 2)) AS revenue, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units
FROM lines GROUP BY month, category_name
