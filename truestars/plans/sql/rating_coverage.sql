-- uses: kept_reviews
SELECT parent_asin, total_ratings, count(review_seq) AS review_count,
       CASE WHEN total_ratings > 0 THEN review_count / total_ratings END AS coverage,
       review_count > total_ratings AS exceeds_total
FROM (
    SELECT parent_asin, first(rating_number ORDER BY meta_seq) AS total_ratings
    FROM product_meta WHERE parent_asin IS NOT NULL GROUP BY parent_asin
) LEFT JOIN kept_reviews USING (parent_asin)
GROUP BY parent_asin, total_ratings
