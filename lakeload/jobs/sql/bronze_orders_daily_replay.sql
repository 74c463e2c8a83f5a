WITH per_day AS (
    SELECT *, CAST(captured_at AS DATE) AS run_day,
           row_number() OVER (PARTITION BY CAST(captured_at AS DATE), order_id ORDER BY captured_at DESC) AS rn
    FROM order_changes
),
batches AS (
    SELECT * FROM per_day
    WHERE rn = 1 AND updated_at >= CAST(run_day AS TIMESTAMP) - INTERVAL 1 DAY
),
last_write AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY run_day DESC) AS k FROM batches
    ) WHERE k = 1
)
SELECT user_id, order_id, CAST(total_amount AS DOUBLE) AS total_amount, address_id, order_date,
       order_status, updated_at, TIMESTAMP '2026-03-27 00:30:00' AS _ingested_at, 'postgres_oltp' AS _source_system
FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM last_write)
UNION ALL
SELECT user_id, order_id, CAST(total_amount AS DOUBLE), address_id, order_date, order_status, updated_at,
       CAST(run_day AS TIMESTAMP) + INTERVAL 30 MINUTE, 'postgres_oltp'
FROM last_write
