-- uses: kept_reviews, reviewer_rings
WITH rated AS (
    SELECT parent_asin, user_id, stars, ring_id
    FROM kept_reviews LEFT JOIN reviewer_rings USING (user_id)
    WHERE parent_asin IS NOT NULL AND stars IS NOT NULL
), outside AS (
    SELECT parent_asin, count(*) AS n, avg(stars) AS mean FROM rated WHERE ring_id IS NULL GROUP BY ALL
)
SELECT ring_id, parent_asin, count(DISTINCT user_id) AS member_count, count(*) AS review_count,
       avg(stars) AS avg_rating, coalesce(n, 0) AS outside_count, mean AS outside_avg_rating,
       avg(stars) - mean AS rating_lift
FROM rated LEFT JOIN outside USING (parent_asin)
WHERE ring_id IS NOT NULL
GROUP BY ring_id, parent_asin, n, mean HAVING member_count >= 2
