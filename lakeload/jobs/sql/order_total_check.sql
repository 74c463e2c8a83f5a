WITH lines AS (
    SELECT order_id, count(*) AS lines,
           CASE WHEN count(*) = count(quantity * unit_price_at_purchase)
                THEN CAST(sum(CAST(quantity AS DECIMAL(38, 2)) * unit_price_at_purchase) AS DECIMAL(38, 2)) END AS line_total
    FROM order_items GROUP BY order_id
),
ships AS (
    SELECT order_id, CAST(sum(shipping_cost) AS DECIMAL(38, 2)) AS shipping_cost FROM shipping GROUP BY order_id
)
SELECT o.order_id, coalesce(l.lines, 0) AS lines, l.line_total, s.shipping_cost, o.total_amount,
       CASE WHEN l.line_total IS NULL OR o.total_amount IS NULL THEN NULL
            ELSE l.line_total + coalesce(s.shipping_cost, 0) = o.total_amount END AS consistent
FROM shop_orders o LEFT JOIN lines l ON o.order_id = l.order_id LEFT JOIN ships s ON o.order_id = s.order_id
