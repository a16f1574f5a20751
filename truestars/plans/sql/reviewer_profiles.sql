-- uses: kept_reviews
SELECT user_id, count(*) AS review_count, count(DISTINCT parent_asin) AS products_reviewed,
       avg(if(verified_purchase, 1, 0)) AS verified_ratio,
       coalesce(sum(helpful_vote), 0)::BIGINT AS helpful_votes, avg(stars) AS avg_rating,
       max(that_day) AS max_daily_reviews,
       avg(abs(stars - others_mean)) FILTER (parent_asin IS NOT NULL) AS avg_deviation
FROM (
    SELECT *, count(written_at) OVER (PARTITION BY user_id, written_at::DATE) AS that_day,
           avg(stars) OVER (PARTITION BY parent_asin ORDER BY user_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS others_mean
    FROM kept_reviews
)
WHERE user_id IS NOT NULL GROUP BY user_id
