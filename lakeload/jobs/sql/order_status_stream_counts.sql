WITH rows AS (
    SELECT DISTINCT order_id, captured_at, updated_at, order_status FROM order_changes WHERE updated_at IS NOT NULL
),
w AS (
    SELECT date_trunc('hour', updated_at) AS window_start, date_trunc('hour', updated_at) + INTERVAL 1 HOUR AS window_end,
           upper(substr(trim(coalesce(order_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 1, 1)) || lower(substr(trim(coalesce(order_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 2)) AS order_status, captured_at
    FROM rows
)
SELECT window_start, window_end, order_status, count(*) AS changes
FROM w WHERE captured_at <= window_end + INTERVAL 24 HOUR
GROUP BY window_start, window_end, order_status
