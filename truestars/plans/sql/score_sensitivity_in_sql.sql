-- uses: scored_listings
WITH confident AS (
    SELECT *, least(5, greatest(0,
        coalesce(avg_rating, 0) + 0.1 * ln(1 + greatest(helpful_votes, 0))
        + 0.2 * ln(1 + verified_purchases) - 2 * repeat_reviewer_ratio
        + if(unique_users > 10 * if(rule_name = 'diversity', factor, 1), 0.5, 0)
        + if(verified_ratio > 0.7 * if(rule_name = 'verified', factor, 1), 0.5, 0)
        + if(review_age_days > 365 * if(rule_name = 'longevity', factor, 1), 0.5, 0)
        - if(review_count < 5 * if(rule_name = 'low_volume', factor, 1), 1, 0)
        - if(rating_outlier, 0.5, 0) - if(helpful_outlier, 0.5, 0)
        - if(recent_review_ratio > 0.8 * if(rule_name = 'recent', factor, 1)
             AND review_velocity > 10 * if(rule_name = 'velocity', factor, 1), 0.5, 0))) AS confidence
    FROM scored_listings,
         unnest(['diversity', 'verified', 'longevity', 'low_volume', 'recent', 'velocity',
                 'few_reviewers']) AS rules(rule_name),
         (VALUES ('half', 0.5::DOUBLE), ('double', 2)) AS settings(setting, factor)
), rescored AS (
    SELECT *, CASE WHEN review_count = 1 THEN 0.25 * confidence
                   WHEN rating_outlier OR helpful_outlier
                        OR unique_users < 3 * if(rule_name = 'few_reviewers', factor, 1) THEN 0
                   ELSE confidence * (1 - repeat_reviewer_ratio) END AS reliability
    FROM confident
)
SELECT product_store, rule_name, setting, count(*) AS product_count,
       count(*) FILTER (abs(confidence - confidence_score) > 1e-9
                        OR abs(reliability - reliability_score) > 1e-9) AS changed_count,
       avg(confidence) AS avg_confidence, avg(reliability) AS avg_reliability
FROM rescored GROUP BY ALL
