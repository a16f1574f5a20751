-- uses: typed_listings
SELECT meta_seq, parent_asin, stripped_title AS product_title, coalesce(len(images), 0) AS image_count,
       amount AS product_price, rating_number AS total_ratings
FROM typed_listings
