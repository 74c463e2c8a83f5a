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
    SELECT s.shipping_id, s.order_id, s.courier_name, s.tracking_number,
           CAST(s.shipping_cost AS DOUBLE) AS shipping_cost, s.shipping_status, o.updated_at,
           TIMESTAMP '2026-03-27 00:30:00' AS _ingested_at, 'postgres_oltp' AS _source_system
    FROM shipping s LEFT JOIN shop_orders o ON s.order_id = o.order_id
),
batch AS (
    SELECT s.shipping_id, s.order_id, s.courier_name, s.tracking_number,
           CAST(s.shipping_cost AS DOUBLE) AS shipping_cost, s.shipping_status, c.updated_at,
           TIMESTAMP '2026-05-01 00:30:00' AS _ingested_at, 'postgres_oltp' AS _source_system
    FROM shipping s JOIN current_orders c ON s.order_id = c.order_id
    WHERE c.updated_at >= TIMESTAMP '2026-03-27 00:00:00'
)
SELECT * FROM first_load WHERE shipping_id NOT IN (SELECT shipping_id FROM batch)
UNION ALL
SELECT * FROM batch
