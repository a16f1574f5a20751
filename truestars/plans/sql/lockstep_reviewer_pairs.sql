-- uses: typed_reviews
WITH visits AS (
    SELECT user_id, parent_asin, "timestamp" AS ms,
           count(DISTINCT parent_asin) OVER (PARTITION BY user_id) AS total
    FROM typed_reviews WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND written_at IS NOT NULL
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(DISTINCT a.parent_asin) AS shared_products,
       a.total AS products_a, b.total AS products_b
FROM visits a JOIN visits b ON a.parent_asin = b.parent_asin AND a.user_id < b.user_id
WHERE abs(a.ms - b.ms) <= 72 * 3600000
GROUP BY ALL HAVING shared_products >= 3
