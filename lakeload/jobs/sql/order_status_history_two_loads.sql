WITH chosen AS (
    SELECT order_id FROM shop_orders WHERE order_status ILIKE '%pending%' ORDER BY order_id LIMIT 100
),
changed AS (
    SELECT o.*, TIMESTAMP '2026-04-01 00:00:00' AS new_updated_at
    FROM shop_orders o JOIN chosen c ON o.order_id = c.order_id
),
opened AS (
    SELECT CAST(user_id AS VARCHAR) AS user_id, order_id, coalesce(CAST(total_amount AS DOUBLE), 0.0) AS total_amount,
           CAST(address_id AS VARCHAR) AS address_id, order_date,
           substr(upper(substr(trim(coalesce(order_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 1, 1))
                  || lower(substr(trim(coalesce(order_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 2)), 1, 15)
               AS order_status,
           updated_at, TIMESTAMP '2026-03-27 00:30:00' AS _ingested_at, 'postgres_oltp' AS _source_system,
           md5(order_id || '|' || coalesce(CAST(updated_at AS VARCHAR), '')) AS scd_id,
           updated_at AS version_updated_at, updated_at AS valid_from
    FROM shop_orders
),
advanced AS (
    SELECT order_id, new_updated_at FROM changed
    WHERE updated_at IS NOT NULL AND new_updated_at > updated_at
)
SELECT o.*, a.new_updated_at AS valid_to
FROM opened o LEFT JOIN advanced a ON o.order_id = a.order_id
UNION ALL
SELECT CAST(c.user_id AS VARCHAR), c.order_id, coalesce(CAST(c.total_amount AS DOUBLE), 0.0),
       CAST(c.address_id AS VARCHAR), c.order_date, 'Completed', c.new_updated_at,
       TIMESTAMP '2026-04-01 00:30:00', 'postgres_oltp',
       md5(c.order_id || '|' || CAST(c.new_updated_at AS VARCHAR)), c.new_updated_at, c.new_updated_at,
       CAST(NULL AS TIMESTAMP)
FROM changed c JOIN advanced a ON c.order_id = a.order_id
