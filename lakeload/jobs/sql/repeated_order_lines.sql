SELECT order_id, product_id, quantity, unit_price_at_purchase, count(*) AS lines, min(item_id) AS first_item_id
FROM order_items
GROUP BY order_id, product_id, quantity, unit_price_at_purchase
HAVING count(*) >= 2
