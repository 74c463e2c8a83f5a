SELECT brand_id, brand_name, country_of_origin,
       TIMESTAMP '2026-03-27 00:30:00' AS _ingested_at, 'postgres_oltp' AS _source_system
FROM brands
