-- uses: scored_listings
WITH compared AS (
    SELECT s.parent_asin, s.main_category, s.product_title, product_price, avg_rating, reliability_score,
           count(*) OVER (PARTITION BY s.main_category) AS compared_count
    FROM scored_listings s JOIN clean_meta m ON m.parent_asin = s.parent_asin
    WHERE product_price > 0 AND avg_rating IS NOT NULL
), rounded AS (
    SELECT *, round(avg_rating, 9) AS stars, round(reliability_score, 9) AS trust FROM compared
)
SELECT p.* EXCLUDE (stars, trust)
FROM rounded p
WHERE NOT EXISTS (
    FROM rounded q
    WHERE q.main_category = p.main_category
      AND q.product_price <= p.product_price AND q.stars >= p.stars AND q.trust >= p.trust
      AND (q.product_price < p.product_price OR q.stars > p.stars OR q.trust > p.trust)
)
