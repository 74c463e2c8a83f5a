WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY captured_at DESC) AS rn FROM order_changes
    ) WHERE rn = 1
),
current_orders AS (
    SELECT order_id, updated_at FROM latest
    UNION ALL
    SELECT order_id, updated_at FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM latest)
),
first_load AS (
    SELECT i.item_id, i.order_id, i.product_id, i.quantity,
           CAST(i.unit_price_at_purchase AS DOUBLE) AS unit_price_at_purchase, o.updated_at,
           TIMESTAMP '2026-03-27 00:30:00' AS _ingested_at, 'postgres_oltp' AS _source_system
    FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id
),
batch AS (
    SELECT i.item_id, i.order_id, i.product_id, i.quantity,
           CAST(i.unit_price_at_purchase AS DOUBLE) AS unit_price_at_purchase, c.updated_at,
           TIMESTAMP '2026-05-01 00:30:00' AS _ingested_at, 'postgres_oltp' AS _source_system
    FROM order_items i JOIN current_orders c ON i.order_id = c.order_id
    WHERE c.updated_at >= TIMESTAMP '2026-03-27 00:00:00'
)
SELECT * FROM first_load WHERE item_id NOT IN (SELECT item_id FROM batch)
UNION ALL
SELECT * FROM batch
