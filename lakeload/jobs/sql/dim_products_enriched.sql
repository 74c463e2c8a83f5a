SELECT p.product_id, p.product_name,
       coalesce((SELECT upper(substr(trim(coalesce(c.category_name, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 1, 1)) || lower(substr(trim(coalesce(c.category_name, 'Unknown'), ' ' || chr(9) || chr(13) || chr(10)), 2)) FROM categories c WHERE c.category_id = p.category_id), 'Unknown') AS category_name,
       b.brand_name, b.country_of_origin, CAST(p.base_price AS DOUBLE) AS base_price, p.weight_grams
FROM products p LEFT JOIN brands b ON p.brand_id = b.brand_id
