-- uses: scored_listings
WITH scores AS (
    SELECT main_category, unnest(['confidence_score', 'reliability_score']) AS score_name,
           unnest([confidence_score, reliability_score]) AS score
    FROM scored_listings
)
SELECT main_category, score_name, bucket_no,
       count(*) FILTER (least(floor(2 * round(score, 9)), 9) = bucket_no) AS product_count,
       product_count / count(*) AS product_share
FROM (SELECT *, unnest(range(10)) AS bucket_no FROM scores)
GROUP BY main_category, score_name, bucket_no
