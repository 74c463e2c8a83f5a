SELECT user_id, email, password_hash, phone_number, created_at, updated_at,
       CASE WHEN updated_at < TIMESTAMP '2026-01-01 00:00:00' THEN TIMESTAMP '2026-01-01 00:30:00'
            ELSE TIMESTAMP '2026-03-27 00:30:00' END AS _ingested_at,
       'postgres_oltp' AS _source_system
FROM shop_users
WHERE updated_at IS NOT NULL
