WITH d AS (
    SELECT user_id, phone_number,
           ('0x' || substr(md5('42|phone_number|' || CAST(user_id AS VARCHAR)), 1, 8))::BIGINT % 100 AS d
    FROM shop_users
)
SELECT user_id,
       CASE WHEN d < 30 THEN replace(phone_number, '+62', '0')
            WHEN d < 60 THEN replace(phone_number, '+62', '62')
            WHEN d < 80 THEN ' ' || phone_number || ' '
            ELSE phone_number END AS phone_number
FROM d
