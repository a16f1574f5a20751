-- uses: listed_kept_reviews, reviewer_rings
SELECT * FROM listed_kept_reviews
UNION ALL
SELECT *, 'without_rings', TIMESTAMP '2025-01-01'
FROM typed_reviews ANTI JOIN reviewer_rings USING (user_id)
QUALIFY row_number() OVER (PARTITION BY user_id, coalesce(text, '') ORDER BY review_seq) = 1
    AND parent_asin IN (SELECT parent_asin FROM product_meta)
