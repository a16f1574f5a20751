-- The exact numbers that approx_brand_reviewers estimates.
-- uses: typed_reviews, clean_meta
WITH branded AS (
    SELECT product_store, date_trunc('month', written_at)::DATE AS written_in, user_id
    FROM typed_reviews JOIN clean_meta USING (parent_asin)
    WHERE user_id IS NOT NULL AND written_at IS NOT NULL
)
SELECT product_store, review_month, count(*) AS row_count, count(DISTINCT user_id) AS approx_users
FROM (SELECT DISTINCT product_store, written_in AS review_month FROM branded)
JOIN branded USING (product_store)
WHERE date_diff('month', written_in, review_month) BETWEEN 0 AND 11
GROUP BY ALL
