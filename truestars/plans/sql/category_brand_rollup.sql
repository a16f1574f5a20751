-- uses: scored_listings
WITH placed AS (
    SELECT unnest(['all', 'category', 'brand', 'category_brand']) AS rollup_level,
           unnest(['*', main_category, '*', main_category]) AS main_category,
           unnest(['*', '*', product_store, product_store]) AS product_store,
           parent_asin, review_count, confidence_score, reliability_score
    FROM scored_listings
), reviewers AS (
    SELECT rollup_level, main_category, product_store, count(DISTINCT user_id) AS reviewer_count
    FROM placed JOIN kept_reviews USING (parent_asin) GROUP BY ALL
)
SELECT rollup_level, main_category, product_store, count(*) AS product_count,
       sum(review_count)::BIGINT AS review_count, reviewer_count,
       avg(confidence_score) AS avg_confidence, median(reliability_score) AS median_reliability
FROM placed JOIN reviewers USING (rollup_level, main_category, product_store)
GROUP BY ALL
