SELECT s.shipping_id, s.order_id, s.courier_name, s.tracking_number,
       CAST(s.shipping_cost AS DOUBLE) AS shipping_cost, s.shipping_status, o.updated_at,
       TIMESTAMP '2026-03-27 00:30:00' AS _ingested_at, 'postgres_oltp' AS _source_system
FROM shipping s LEFT JOIN shop_orders o ON s.order_id = o.order_id
