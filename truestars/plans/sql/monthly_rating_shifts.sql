-- uses: dated_reviews
WITH months AS (
    SELECT parent_asin, date_trunc('month', written_at)::DATE AS review_month, count(*) AS rating_count,
           avg(stars) AS avg_rating, sum(stars) AS total
    FROM dated_reviews WHERE stars IS NOT NULL GROUP BY ALL
)
SELECT *, rating_count >= 5 AND prior_count >= 5
          AND round(abs(avg_rating - prior_avg_rating), 9) >= 1 AS is_shift
FROM (
    SELECT * EXCLUDE (total), coalesce(sum(rating_count) OVER earlier, 0)::BIGINT AS prior_count,
           sum(total) OVER earlier / sum(rating_count) OVER earlier AS prior_avg_rating
    FROM months
    WINDOW earlier AS (PARTITION BY parent_asin ORDER BY review_month
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
