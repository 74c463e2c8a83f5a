WITH latest AS (
    SELECT order_id, user_id FROM shop_orders WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY order_date DESC NULLS LAST, order_id DESC) = 1
),
placed AS (
    SELECT order_id AS copied_id, user_id, (SELECT count(*) FROM shop_orders) + row_number() OVER (ORDER BY user_id) AS number
    FROM latest
)
SELECT (SELECT coalesce(max(item_id), 0) FROM order_items) + row_number() OVER (ORDER BY number, i.item_id) AS item_id,
       'ORD-INCR-' || number || '-' || upper(substr(md5(copied_id), 1, 6)) AS order_id,
       user_id, i.product_id, i.quantity, p.base_price AS unit_price_at_purchase
FROM placed JOIN order_items i ON i.order_id = copied_id LEFT JOIN products p ON p.product_id = i.product_id
