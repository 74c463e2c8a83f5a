WITH per_day AS (
    SELECT *, CAST(captured_at AS DATE) AS run_day,
           row_number() OVER (PARTITION BY CAST(captured_at AS DATE), order_id ORDER BY captured_at DESC) AS rn
    FROM order_changes
),
daily_last AS (
    SELECT * FROM per_day WHERE rn = 1 AND updated_at >= CAST(run_day AS TIMESTAMP) - INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_day DESC) = 1
),
daily AS (
    SELECT order_id, user_id, address_id, order_date, total_amount, order_status, updated_at FROM daily_last
    UNION ALL
    SELECT order_id, user_id, address_id, order_date, total_amount, order_status, updated_at
    FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM daily_last)
),
wide_last AS (
    SELECT * FROM per_day WHERE rn = 1 AND updated_at >= CAST(run_day AS TIMESTAMP) - INTERVAL 9 DAY
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_day DESC) = 1
),
wide AS (
    SELECT order_id, user_id, address_id, order_date, total_amount, order_status, updated_at FROM wide_last
    UNION ALL
    SELECT order_id, user_id, address_id, order_date, total_amount, order_status, updated_at
    FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM wide_last)
)
SELECT w.order_id,
       CASE WHEN d.order_id IS NULL THEN 'added'
            WHEN w.updated_at IS NOT DISTINCT FROM d.updated_at THEN 'changed'
            WHEN d.updated_at IS NULL OR w.updated_at > d.updated_at THEN 'newer'
            ELSE 'older' END AS effect,
       d.order_status AS daily_status, w.order_status AS backfill_status,
       d.updated_at AS daily_updated_at, w.updated_at AS backfill_updated_at
FROM wide w LEFT JOIN daily d ON d.order_id = w.order_id
WHERE d.order_id IS NULL
   OR (w.user_id, w.address_id, w.order_date, w.total_amount, w.order_status, w.updated_at)
      IS DISTINCT FROM (d.user_id, d.address_id, d.order_date, d.total_amount, d.order_status, d.updated_at)
