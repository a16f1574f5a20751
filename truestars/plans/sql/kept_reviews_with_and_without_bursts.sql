-- uses: listed_kept_reviews, daily_review_bursts
SELECT * FROM listed_kept_reviews
UNION ALL
SELECT * REPLACE ('without_bursts' AS population)
FROM listed_kept_reviews k
ANTI JOIN daily_review_bursts b ON b.parent_asin = k.parent_asin AND review_day = written_at::DATE
