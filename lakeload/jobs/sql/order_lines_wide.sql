SELECT i.item_id, i.order_id, o.user_id, o.order_date,
       CASE WHEN o.order_id IS NULL THEN NULL ELSE upper(substr(trim(coalesce(o.order_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 1, 1)) || lower(substr(trim(coalesce(o.order_status, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 2)) END AS order_status,
       i.product_id, p.product_name,
       CASE WHEN p.product_id IS NULL THEN NULL
            ELSE coalesce((SELECT upper(substr(trim(coalesce(c.category_name, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 1, 1)) || lower(substr(trim(coalesce(c.category_name, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 2)) FROM categories c WHERE c.category_id = p.category_id), 'Unknown') END
           AS category_name,
       b.brand_name, i.quantity, i.quantity * CAST(i.unit_price_at_purchase AS DOUBLE) AS line_amount
FROM order_items i
LEFT JOIN shop_orders o ON i.order_id = o.order_id
LEFT JOIN products p ON i.product_id = p.product_id
LEFT JOIN brands b ON p.brand_id = b.brand_id
