SELECT user_id, email, password_hash, phone_number, created_at, updated_at,
       TIMESTAMP '2026-03-27 00:30:00' AS _ingested_at, 'postgres_oltp' AS _source_system
FROM shop_users
