SELECT i.item_id, i.product_id, CAST(i.unit_price_at_purchase AS DOUBLE) AS unit_price,
       CAST(p.base_price AS DOUBLE) AS base_price,
       CAST(i.unit_price_at_purchase AS DOUBLE) = CAST(p.base_price AS DOUBLE) AS price_matches
FROM order_items i LEFT JOIN products p ON i.product_id = p.product_id
