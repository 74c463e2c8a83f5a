WITH events AS (
    SELECT order_id, user_id, address_id, order_date, total_amount, order_status, updated_at,
           TIMESTAMP '2026-03-27 00:30:00' AS _ingested_at, 0 AS later
    FROM shop_orders
    UNION ALL
    SELECT order_id, user_id, address_id, order_date, total_amount, order_status, updated_at, captured_at, 1 FROM order_changes
),
chosen AS (
    SELECT *, max(updated_at) OVER (PARTITION BY order_id) AS newest FROM events
    QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY later, _ingested_at) = 1
)
SELECT CAST(user_id AS VARCHAR) AS user_id, order_id,
       coalesce(CAST(total_amount AS DOUBLE), 0.0) AS total_amount, CAST(address_id AS VARCHAR) AS address_id, order_date,
       substr(upper(substr(trim(coalesce(order_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 1, 1))
              || lower(substr(trim(coalesce(order_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 2)), 1, 15) AS order_status,
       updated_at, _ingested_at, 'postgres_oltp' AS _source_system,
       md5(order_id || '|' || coalesce(CAST(updated_at AS VARCHAR), '')) AS scd_id,
       updated_at AS version_updated_at, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS valid_to
FROM chosen WHERE updated_at IS NOT NULL OR newest IS NULL
