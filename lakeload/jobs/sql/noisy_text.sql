WITH d AS (
    SELECT brand_id, brand_name,
           ('0x' || substr(md5('42|brand_name|' || CAST(brand_id AS VARCHAR)), 1, 8))::BIGINT % 100 AS d
    FROM brands
)
SELECT brand_id,
       CASE WHEN d < 15 THEN lower(brand_name)
            WHEN d < 30 THEN upper(brand_name)
            WHEN d < 45 THEN '   ' || brand_name || '  '
            WHEN d < 50 THEN translate(brand_name, 'abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                       'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz')
            ELSE brand_name END AS brand_name
FROM d
