-- uses: scored_listings
WITH compared AS (
    SELECT s.parent_asin, s.main_category, s.product_title, product_price, avg_rating, reliability_score,
           round(avg_rating, 9) AS stars, round(reliability_score, 9) AS trust
    FROM scored_listings s JOIN clean_meta m ON m.parent_asin = s.parent_asin
    WHERE product_price > 0 AND avg_rating IS NOT NULL
)
SELECT p.* EXCLUDE (stars, trust), count(*) OVER (PARTITION BY p.parent_asin) - 1 AS as_good_count,
       q.parent_asin AS alternative_asin, q.product_price AS alternative_price,
       p.product_price - q.product_price AS saving
FROM compared p
JOIN compared q ON q.main_category = p.main_category AND q.stars >= p.stars AND q.trust >= p.trust
QUALIFY saving > 0 AND row_number() OVER (
    PARTITION BY p.parent_asin ORDER BY q.product_price, q.stars DESC, q.trust DESC, q.parent_asin DESC) = 1
