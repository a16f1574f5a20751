-- uses: price_runs, clean_meta, dated_reviews
WITH known AS (
    SELECT parent_asin, product_store FROM clean_meta WHERE product_store NOT IN ('', 'Unknown Brand')
), offers AS (
    SELECT product_store, valid_from AS since, least(valid_to, valid_from + INTERVAL 30 DAY) AS till
    FROM price_runs JOIN known USING (parent_asin) WHERE new_price < old_price
), instants AS (
    SELECT product_store, instant, count(*) FILTER (since <= instant AND instant < till) AS open_cuts
    FROM (SELECT DISTINCT product_store, unnest([since, till]) AS instant FROM offers)
    JOIN offers USING (product_store)
    GROUP BY product_store, instant
), sales AS (
    SELECT product_store, min(instant) AS sale_start, sale_end, max(open_cuts) AS peak_products
    FROM (SELECT *, min(instant) FILTER (open_cuts = 0) OVER (
              PARTITION BY product_store ORDER BY instant DESC) AS sale_end FROM instants)
    WHERE open_cuts > 0 GROUP BY product_store, sale_end
), sums AS (
    SELECT k.product_store, sale_start, count(*) AS ratings, avg(stars) AS mean
    FROM dated_reviews JOIN known k USING (parent_asin)
    LEFT JOIN sales s ON s.product_store = k.product_store AND sale_start <= written_at AND written_at < sale_end
    WHERE stars BETWEEN 1 AND 5 GROUP BY ALL
)
SELECT s.*,
       (SELECT count(*) FROM offers o
        WHERE o.product_store = s.product_store AND since < s.sale_end AND s.sale_start < till) AS cut_count,
       coalesce(own.ratings, 0) AS rating_count, own.mean AS avg_rating, usual.mean AS usual_avg_rating,
       own.mean - usual.mean AS rating_shift
FROM sales s
LEFT JOIN sums own ON own.product_store = s.product_store AND own.sale_start = s.sale_start
LEFT JOIN sums usual ON usual.product_store = s.product_store AND usual.sale_start IS NULL
