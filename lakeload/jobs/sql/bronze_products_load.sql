SELECT product_id, category_id, brand_id, product_name, CAST(base_price AS DOUBLE) AS base_price,
       weight_grams, updated_at,
       TIMESTAMP '2026-03-27 00:30:00' AS _ingested_at, 'postgres_oltp' AS _source_system
FROM products
