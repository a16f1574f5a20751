-- uses: kept_reviews, listing_versions
WITH branded AS (
    SELECT * FROM listing_versions WHERE NOT is_deleted AND product_store NOT IN ('', 'Unknown Brand')
), rated AS (
    SELECT r.parent_asin, last.product_store, stars,
           nullif(seen.product_store, last.product_store) AS earlier_brand
    FROM kept_reviews r
    JOIN branded last ON last.parent_asin = r.parent_asin AND last.valid_to IS NULL
    LEFT JOIN branded seen ON seen.parent_asin = r.parent_asin
        AND written_at >= coalesce(seen.valid_from, '-infinity')
        AND written_at < coalesce(seen.valid_to, 'infinity')
    WHERE stars BETWEEN 1 AND 5
)
SELECT parent_asin, product_store, count(DISTINCT earlier_brand) AS earlier_brands,
       count(earlier_brand) AS inherited_count,
       avg(stars) FILTER (earlier_brand IS NOT NULL) AS inherited_avg_rating,
       count(*) FILTER (earlier_brand IS NULL) AS own_count,
       avg(stars) FILTER (earlier_brand IS NULL) AS own_avg_rating,
       avg(stars) - own_avg_rating AS rating_lift
FROM rated GROUP BY parent_asin, product_store HAVING earlier_brands > 0
