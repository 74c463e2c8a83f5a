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
    SELECT p.payment_id, p.order_id, p.payment_method, p.payment_status, p.payment_date, o.updated_at,
           TIMESTAMP '2026-03-27 00:30:00' AS _ingested_at, 'postgres_oltp' AS _source_system
    FROM payments p LEFT JOIN shop_orders o ON p.order_id = o.order_id
),
batch AS (
    SELECT p.payment_id, p.order_id, p.payment_method, p.payment_status, p.payment_date, c.updated_at,
           TIMESTAMP '2026-05-01 00:30:00' AS _ingested_at, 'postgres_oltp' AS _source_system
    FROM payments p JOIN current_orders c ON p.order_id = c.order_id
    WHERE c.updated_at >= TIMESTAMP '2026-03-27 00:00:00'
)
SELECT * FROM first_load WHERE payment_id NOT IN (SELECT payment_id FROM batch)
UNION ALL
SELECT * FROM batch
