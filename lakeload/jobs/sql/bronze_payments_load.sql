SELECT p.payment_id, p.order_id, p.payment_method, p.payment_status, p.payment_date, o.updated_at,
       TIMESTAMP '2026-03-27 00:30:00' AS _ingested_at, 'postgres_oltp' AS _source_system
FROM payments p LEFT JOIN shop_orders o ON p.order_id = o.order_id
