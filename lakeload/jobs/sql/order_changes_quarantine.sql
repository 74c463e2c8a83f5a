WITH rows AS (
    SELECT DISTINCT order_id, captured_at, updated_at FROM order_changes
),
classified AS (
    SELECT r.order_id, r.captured_at, r.updated_at,
           greatest(
               (SELECT max(p.updated_at) FROM rows p WHERE p.order_id = r.order_id AND p.captured_at < r.captured_at),
               (SELECT max(o.updated_at) FROM shop_orders o WHERE o.order_id = r.order_id)
           ) AS prior_max
    FROM rows r
)
SELECT order_id, captured_at, updated_at,
       CASE WHEN updated_at IS NULL THEN 'null_updated_at'
            WHEN captured_at > updated_at + INTERVAL 48 HOUR THEN 'late'
            WHEN prior_max IS NOT NULL AND updated_at < prior_max THEN 'backwards'
            END AS reason
FROM classified
