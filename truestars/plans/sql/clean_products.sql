-- uses: clean_reviews, clean_meta
SELECT parent_asin, user_id, user_rating, review_text, images_link, date_reviewed,
       least(votes, quantile_cont(votes, 0.99) OVER ()) AS helpful_votes, verified_purchases,
       product_title, [product_features] AS product_features, [product_images] AS product_images,
       product_store, product_price, total_ratings, price_unavailable
FROM (
    SELECT parent_asin, coalesce(sum(helpful_votes), 0)::DOUBLE AS votes,
           list(user_id ORDER BY review_seq) AS user_id,
           list(user_rating ORDER BY review_seq) AS user_rating,
           list(review_text ORDER BY review_seq) AS review_text,
           list(images_link ORDER BY review_seq) AS images_link,
           list(date_reviewed ORDER BY review_seq) AS date_reviewed,
           list(verified_purchases ORDER BY review_seq) AS verified_purchases
    FROM clean_reviews GROUP BY parent_asin
) JOIN clean_meta USING (parent_asin)
