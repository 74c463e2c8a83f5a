WITH o AS (
    SELECT order_id,
           upper(substr(trim(coalesce(order_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 1, 1))
           || lower(substr(trim(coalesce(order_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 2)) AS status
    FROM shop_orders
),
c AS (
    SELECT o.order_id, o.status,
           (SELECT count(*) FROM payments p WHERE p.order_id = o.order_id) AS payments,
           (SELECT count(*) FROM shipping s WHERE s.order_id = o.order_id) AS shipments
    FROM o
)
SELECT order_id, status, payments, shipments FROM c
WHERE (status = 'Cancelled' AND payments > 0) OR (status <> 'Cancelled' AND (payments = 0 OR shipments = 0))
