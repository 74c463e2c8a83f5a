WITH RECURSIVE phones AS (
    SELECT user_id, trim(phone_number, E' \t\r\n') AS phone FROM shop_users
),
contacts AS (
    SELECT user_id, 'email ' || lower(trim(email, E' \t\r\n')) AS contact FROM shop_users WHERE trim(email, E' \t\r\n') <> ''
    UNION ALL
    SELECT user_id, 'phone ' || digits FROM (
        SELECT user_id, regexp_replace(CASE WHEN phone LIKE '0%' THEN '62' || substr(phone, 2) ELSE phone END, '[^0-9]', '', 'g') AS digits
        FROM phones
    ) WHERE digits <> ''
),
shared AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM contacts a JOIN contacts b USING (contact)
),
reached AS (
    SELECT user_id AS one, user_id AS other FROM shop_users
    UNION
    SELECT r.one, s.other FROM reached r JOIN shared s ON s.one = r.other
),
persons AS (SELECT one AS user_id, min(other) AS person_id FROM reached GROUP BY one),
words AS (
    SELECT address_id, string_split(regexp_replace(lower(trim(province, E' \t\r\n')), '\s+', ' ', 'g'), ' ') AS p,
           string_split(regexp_replace(lower(trim(city, E' \t\r\n')), '\s+', ' ', 'g'), ' ') AS c
    FROM user_addresses
),
addresses AS (
    SELECT address_id, array_to_string(list_transform(p, lambda w: upper(w[1]) || w[2:]), ' ') AS province,
           array_to_string(list_transform(c, lambda w: upper(w[1]) || w[2:]), ' ') AS city
    FROM words
),
places AS (
    SELECT address_id, dense_rank() OVER (ORDER BY province NULLS FIRST, city NULLS FIRST) AS place_id FROM addresses
),
images AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY captured_at DESC) AS rn FROM order_changes),
orders_now AS (
    SELECT order_id, user_id, address_id, order_date, order_status FROM images WHERE rn = 1
    UNION ALL
    SELECT order_id, user_id, address_id, order_date, order_status FROM shop_orders
    WHERE order_id NOT IN (SELECT order_id FROM order_changes)
),
labelled AS (SELECT *, trim(coalesce(order_status, 'Unknown'), E' \t\r\n') AS label FROM orders_now)
SELECT i.item_id, i.order_id, CAST(o.order_date AS DATE) AS order_day,
       substr(upper(substr(o.label, 1, 1)) || lower(substr(o.label, 2)), 1, 15) AS order_status,
       persons.person_id, products.product_id, places.place_id, i.quantity,
       CAST(i.quantity * i.unit_price_at_purchase AS DECIMAL(38, 2)) AS line_amount
FROM order_items i
JOIN labelled o ON o.order_id = i.order_id
LEFT JOIN persons ON persons.user_id = o.user_id
LEFT JOIN products ON products.product_id = i.product_id
LEFT JOIN places ON places.address_id = o.address_id
