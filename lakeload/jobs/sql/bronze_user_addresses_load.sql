SELECT a.address_id, a.user_id, a.province, a.city, a.postal_code, a.full_address,
       u.created_at, u.updated_at,
       TIMESTAMP '2026-03-27 00:30:00' AS _ingested_at, 'postgres_oltp' AS _source_system
FROM user_addresses a LEFT JOIN shop_users u ON a.user_id = u.user_id
