WITH basket AS (
    SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
holding AS (SELECT product_id, count(*) AS orders FROM basket GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM basket)
           / (any_value(x.orders) * any_value(y.orders)) AS lift
FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN holding x ON x.product_id = a.product_id JOIN holding y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
