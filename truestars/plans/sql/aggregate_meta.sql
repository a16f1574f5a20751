-- uses: typed_listings
SELECT parent_asin,
       first(title ORDER BY meta_seq) FILTER (title IS NOT NULL) AS product_title,
       list(coalesce(features, []) ORDER BY meta_seq) AS product_features,
       list(coalesce(images, []) ORDER BY meta_seq) AS product_images,
       first(store ORDER BY meta_seq) FILTER (store IS NOT NULL) AS product_store,
       first(amount ORDER BY meta_seq) FILTER (amount IS NOT NULL) AS product_price,
       coalesce(sum(rating_number), 0)::BIGINT AS total_ratings
FROM typed_listings WHERE parent_asin IS NOT NULL GROUP BY parent_asin
