-- uses: kept_reviews, price_runs
WITH steps AS (
    SELECT parent_asin, valid_from AS changed_at, old_price, new_price,
           greatest(valid_from - INTERVAL 30 DAY,
                    lag(valid_from) OVER (PARTITION BY parent_asin ORDER BY valid_from NULLS FIRST)) AS opens,
           least(valid_from + INTERVAL 30 DAY, valid_to) AS closes
    FROM price_runs QUALIFY old_price <> new_price
)
SELECT s.parent_asin, changed_at, old_price, new_price,
       count(*) FILTER (written_at < changed_at) AS before_count,
       avg(stars) FILTER (written_at < changed_at) AS before_avg_rating,
       count(*) FILTER (written_at >= changed_at) AS after_count,
       avg(stars) FILTER (written_at >= changed_at) AS after_avg_rating,
       after_avg_rating - before_avg_rating AS rating_shift
FROM steps s
LEFT JOIN (FROM kept_reviews WHERE stars BETWEEN 1 AND 5) r
    ON r.parent_asin = s.parent_asin AND written_at >= opens AND written_at < closes
GROUP BY s.parent_asin, changed_at, old_price, new_price
