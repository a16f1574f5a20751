-- uses: kept_reviews
SELECT *, least(verified_count, unverified_count) >= 3
          AND round(unverified_avg - verified_avg, 9) >= 1 AS is_inflated
FROM (
    SELECT parent_asin, count(stars) FILTER (verified_purchase) AS verified_count,
           count(stars) FILTER (verified_purchase IS NOT TRUE) AS unverified_count,
           avg(stars) FILTER (verified_purchase) AS verified_avg,
           avg(stars) FILTER (verified_purchase IS NOT TRUE) AS unverified_avg
    FROM kept_reviews WHERE parent_asin IS NOT NULL GROUP BY parent_asin
)
WHERE verified_count > 0 AND unverified_count > 0
