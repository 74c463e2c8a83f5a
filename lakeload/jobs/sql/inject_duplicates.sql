SELECT item_id, 1 AS copy, order_id, product_id, quantity, unit_price_at_purchase FROM order_items
UNION ALL
SELECT item_id, 2, order_id, product_id, quantity, unit_price_at_purchase FROM order_items
WHERE ('0x' || substr(md5('42|duplicate|' || CAST(item_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 5
