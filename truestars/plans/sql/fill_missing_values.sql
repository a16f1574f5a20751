SELECT meta_seq, 'default' AS fill_mode, coalesce(parent_asin, '') AS parent_asin,
       coalesce(title, '') AS title, coalesce(store, '') AS store, coalesce(price, '') AS price,
       rating_number, features, images
FROM product_meta
UNION ALL
SELECT meta_seq, 'mapped', parent_asin, title, coalesce(store, 'Unknown Brand'), price,
       coalesce(rating_number, 0), coalesce(features, []), coalesce(images, [])
FROM product_meta
