SELECT i.item_id, i.order_id, i.product_id, i.quantity,
       CAST(i.unit_price_at_purchase AS DOUBLE) AS unit_price_at_purchase, o.updated_at,
       TIMESTAMP '2026-03-27 00:30:00' AS _ingested_at, 'postgres_oltp' AS _source_system
FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id
