-- uses: score_history
WITH drifts AS (
    SELECT as_of_date, least(floor(round(reliability_score, 9)), 4)::BIGINT AS reliability_band,
           abs(avg_rating - (
               SELECT avg(stars) FROM scoring_input later
               WHERE later.parent_asin = h.parent_asin AND year(later.as_of) = year(as_of_date) + 1
                 AND arrived_at > as_of_date)) AS drift
    FROM score_history h WHERE year(as_of_date) <= 2024
)
SELECT as_of_date, reliability_band, count(*) AS product_count, count(drift) AS followed_count,
       avg(drift) AS avg_drift, median(drift) AS median_drift
FROM drifts GROUP BY as_of_date, reliability_band
