SELECT order_id, user_id, address_id, order_date, total_amount, order_status, updated_at, captured_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, captured_at DESC) AS rn
    FROM order_changes
) WHERE rn = 1
