WITH events AS (
    SELECT order_id, user_id, address_id, order_date, total_amount, order_status, updated_at,
           TIMESTAMP '2026-03-27 00:30:00' AS _ingested_at, TIMESTAMP '1900-01-01 00:00:00' AS seq
    FROM shop_orders
    UNION ALL
    SELECT DISTINCT order_id, user_id, address_id, order_date, total_amount, order_status, updated_at,
           captured_at, captured_at
    FROM order_changes
),
numbered AS (
    SELECT e.*, first_value(updated_at) OVER (PARTITION BY order_id ORDER BY seq) AS first_u,
           row_number() OVER (PARTITION BY order_id ORDER BY seq) AS k
    FROM events e
),
versions AS (
    SELECT * FROM numbered e
    WHERE e.k = 1
       OR (e.first_u IS NOT NULL AND e.updated_at IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM events p WHERE p.order_id = e.order_id AND p.seq < e.seq
                           AND p.updated_at >= e.updated_at))
),
history AS (
    SELECT CAST(user_id AS VARCHAR) AS user_id, order_id,
           coalesce(CAST(total_amount AS DOUBLE), 0.0) AS total_amount, CAST(address_id AS VARCHAR) AS address_id,
           order_date,
           substr(upper(substr(trim(coalesce(order_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 1, 1))
                  || lower(substr(trim(coalesce(order_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 2)), 1, 15)
               AS order_status,
           updated_at, _ingested_at, 'postgres_oltp' AS _source_system,
           md5(order_id || '|' || coalesce(CAST(updated_at AS VARCHAR), '')) AS scd_id,
           updated_at AS version_updated_at, updated_at AS valid_from,
           lead(updated_at) OVER (PARTITION BY order_id ORDER BY seq) AS valid_to
    FROM versions
)
SELECT * FROM history
