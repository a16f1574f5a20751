-- uses: kept_reviews
SELECT review_seq, parent_asin, user_id, stars AS user_rating,
       CASE WHEN parent_asin IS NOT NULL THEN count(*) OVER product END AS review_count,
       CASE WHEN parent_asin IS NOT NULL THEN avg(stars) OVER product END AS avg_rating
FROM kept_reviews WINDOW product AS (PARTITION BY parent_asin)
