SELECT product_id,
       CASE WHEN ('0x' || substr(md5('42|weight_grams|' || CAST(product_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 10
            THEN NULL ELSE weight_grams END AS weight_grams
FROM products
