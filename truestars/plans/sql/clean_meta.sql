-- uses: typed_listings
SELECT parent_asin, main_category,
       CASE WHEN title IS NULL THEN 'Unknown Product'
            WHEN length(stripped_title) > 50 THEN left(stripped_title, 47) || '...'
            ELSE stripped_title END AS product_title,
       coalesce(features, []) AS product_features, coalesce(images, []) AS product_images,
       if(store_name = 'Loreal Paris', 'L''Oreal', store_name) AS product_store,
       coalesce(amount, 0) AS product_price, coalesce(rating_number, 0) AS total_ratings,
       amount IS NULL AS price_unavailable
FROM typed_listings
WHERE parent_asin IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parent_asin ORDER BY meta_seq) = 1
