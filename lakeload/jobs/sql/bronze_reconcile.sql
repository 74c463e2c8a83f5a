WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY captured_at DESC) AS rn FROM order_changes
    ) WHERE rn = 1
),
source_state AS (
    SELECT order_id, user_id, address_id, order_date, total_amount, order_status, updated_at FROM latest
    UNION ALL
    SELECT order_id, user_id, address_id, order_date, total_amount, order_status, updated_at
    FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM latest)
),
per_day AS (
    SELECT *, CAST(captured_at AS DATE) AS run_day,
           row_number() OVER (PARTITION BY CAST(captured_at AS DATE), order_id ORDER BY captured_at DESC) AS rn
    FROM order_changes
),
last_write AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY run_day DESC) AS k
        FROM per_day WHERE rn = 1 AND updated_at >= CAST(run_day AS TIMESTAMP) - INTERVAL 1 DAY
    ) WHERE k = 1
),
bronze AS (
    SELECT order_id, user_id, address_id, order_date, total_amount, order_status, updated_at
    FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM last_write)
    UNION ALL
    SELECT order_id, user_id, address_id, order_date, total_amount, order_status, updated_at FROM last_write
)
SELECT coalesce(s.order_id, b.order_id) AS order_id,
       CASE WHEN b.order_id IS NULL THEN 'missing'
            WHEN s.order_id IS NULL THEN 'extra'
            ELSE 'different' END AS issue
FROM source_state s FULL OUTER JOIN bronze b ON s.order_id = b.order_id
WHERE s.order_id IS NULL OR b.order_id IS NULL
   OR s.user_id IS DISTINCT FROM b.user_id OR s.address_id IS DISTINCT FROM b.address_id
   OR s.order_date IS DISTINCT FROM b.order_date
   OR CAST(s.total_amount AS DOUBLE) IS DISTINCT FROM CAST(b.total_amount AS DOUBLE)
   OR s.order_status IS DISTINCT FROM b.order_status OR s.updated_at IS DISTINCT FROM b.updated_at
