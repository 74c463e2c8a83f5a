SELECT CAST(i.item_id AS VARCHAR) AS item_id, i.order_id, CAST(i.product_id AS VARCHAR) AS product_id,
       CAST(i.quantity AS INTEGER) AS quantity, CAST(i.unit_price_at_purchase AS DOUBLE) AS unit_price_at_purchase,
       o.updated_at, TIMESTAMP '2026-03-27 00:30:00' AS _ingested_at, 'postgres_oltp' AS _source_system,
       md5(CAST(i.item_id AS VARCHAR) || '|' || coalesce(CAST(o.updated_at AS VARCHAR), '')) AS scd_id,
       o.updated_at AS version_updated_at, o.updated_at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id
