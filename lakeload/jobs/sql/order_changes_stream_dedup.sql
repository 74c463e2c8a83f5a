SELECT DISTINCT order_id, user_id, address_id, order_date, total_amount, order_status, updated_at, captured_at
FROM order_changes
