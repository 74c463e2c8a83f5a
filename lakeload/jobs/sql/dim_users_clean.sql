WITH t AS (
    SELECT user_id, lower(trim(email, ' ' || chr(9) || chr(13) || chr(10))) AS email,
           trim(phone_number, ' ' || chr(9) || chr(13) || chr(10)) AS phone, created_at, updated_at
    FROM shop_users
)
SELECT user_id, email,
       CASE WHEN phone LIKE '+62%' THEN phone
            WHEN phone LIKE '62%' THEN '+' || phone
            WHEN phone LIKE '0%' THEN '+62' || substr(phone, 2)
            ELSE phone END AS phone_number,
       created_at, updated_at
FROM t
