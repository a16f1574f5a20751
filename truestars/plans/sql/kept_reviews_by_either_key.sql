-- uses: listed_kept_reviews
SELECT * FROM listed_kept_reviews
UNION ALL
SELECT *, 'variant', TIMESTAMP '2025-01-01'
FROM typed_reviews SEMI JOIN product_meta USING (parent_asin)
QUALIFY row_number() OVER (PARTITION BY parent_asin, user_id, coalesce(text, '') ORDER BY review_seq) = 1
