SELECT user_id, order_id, CAST(total_amount AS DOUBLE) AS total_amount, address_id, order_date,
       order_status, updated_at,
       TIMESTAMP '2026-03-27 00:30:00' AS _ingested_at, 'postgres_oltp' AS _source_system
FROM shop_orders
