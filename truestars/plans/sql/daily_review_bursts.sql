-- uses: dated_reviews
WITH days AS (
    SELECT parent_asin, written_at::DATE AS review_day, count(*) AS review_count,
           count(DISTINCT user_id) AS user_count,
           count(*) FILTER (verified_purchase IS NOT TRUE) AS unverified_count
    FROM dated_reviews GROUP BY ALL
)
SELECT parent_asin, review_day, review_count, earlier / 28 AS baseline, user_count, unverified_count
FROM (
    SELECT *, coalesce(sum(review_count) OVER (PARTITION BY parent_asin ORDER BY review_day
        RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS earlier
    FROM days
)
WHERE review_count >= 5 AND review_count * 28 > 3 * earlier
