WITH o AS (SELECT *, upper(substr(trim(coalesce(order_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 1, 1)) || lower(substr(trim(coalesce(order_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 2)) AS status FROM shop_orders)
SELECT user_id, count(*) AS orders,
       count(*) FILTER (WHERE status = 'Completed') AS completed,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(sum(total_amount) FILTER (WHERE status = 'Completed') AS DECIMAL(38, 2)) AS completed_amount
FROM o GROUP BY user_id
