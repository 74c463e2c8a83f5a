WITH captured AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY captured_at DESC) AS rn
    FROM order_changes
    WHERE captured_at >= TIMESTAMP '2026-03-28 00:00:00' AND captured_at < TIMESTAMP '2026-03-29 00:00:00'
),
batch AS (
    SELECT * FROM captured WHERE rn = 1 AND updated_at >= TIMESTAMP '2026-03-27 00:00:00'
)
SELECT user_id, order_id, CAST(total_amount AS DOUBLE) AS total_amount, address_id, order_date,
       order_status, updated_at, TIMESTAMP '2026-03-27 00:30:00' AS _ingested_at, 'postgres_oltp' AS _source_system
FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM batch)
UNION ALL
SELECT user_id, order_id, CAST(total_amount AS DOUBLE), address_id, order_date, order_status, updated_at,
       TIMESTAMP '2026-03-28 00:30:00', 'postgres_oltp'
FROM batch
