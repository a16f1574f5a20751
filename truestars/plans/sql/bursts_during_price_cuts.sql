-- uses: daily_review_bursts, price_runs, clean_meta
WITH bursts AS (
    SELECT parent_asin, min(review_day)::TIMESTAMP AS burst_start,
           (max(review_day) + 1)::TIMESTAMP AS burst_end, sum(review_count)::BIGINT AS review_count
    FROM (
        SELECT *, review_day - row_number() OVER (PARTITION BY parent_asin ORDER BY review_day)::INT AS run
        FROM daily_review_bursts
    )
    GROUP BY parent_asin, run
), cuts AS (
    SELECT parent_asin, valid_from AS cut_start, valid_to AS cut_end, old_price, new_price
    FROM price_runs WHERE new_price < old_price
), brands AS (
    SELECT parent_asin, product_store FROM clean_meta WHERE product_store NOT IN ('', 'Unknown Brand')
), sales AS (
    SELECT b.parent_asin, burst_start, count(cut_start) AS brand_cuts
    FROM (FROM bursts JOIN brands USING (parent_asin)) b
    LEFT JOIN (FROM cuts JOIN brands USING (parent_asin)) c ON c.product_store = b.product_store
        AND cut_start < burst_end AND burst_start < coalesce(cut_end, 'infinity')
    GROUP BY ALL
)
SELECT b.parent_asin, burst_start, burst_end, review_count, cut_start, cut_end, old_price, new_price,
       brand_cuts
FROM bursts b
LEFT JOIN sales USING (parent_asin, burst_start)
LEFT JOIN cuts c ON c.parent_asin = b.parent_asin
    AND cut_start < burst_end AND burst_start < coalesce(cut_end, 'infinity')
