-- Every product is read once and scored under all rule sets, each of which scales one threshold.
WITH rule_sets AS (
    SELECT *, if(setting = 'half', 0.5D, 2D) AS factor
    FROM {products}
    LATERAL VIEW explode(array(
        'diversity', 'verified', 'longevity', 'low_volume', 'recent', 'velocity', 'few_reviewers'
    )) AS rule_name
    LATERAL VIEW explode(array('half', 'double')) AS setting
), confident AS (
    SELECT *, confidence_score(
        avg_rating, review_count, unique_users, verified_ratio, review_age_days, rating_outlier,
        helpful_outlier, helpful_votes, verified_purchases, repeat_reviewer_ratio,
        recent_review_ratio, review_velocity,
        diverse_above_users => $diverse_above_users * if(rule_name = 'diversity', factor, 1),
        verified_above_ratio => $verified_above_ratio * if(rule_name = 'verified', factor, 1),
        established_after_days => $established_after_days * if(rule_name = 'longevity', factor, 1),
        low_volume_below => $low_volume_below * if(rule_name = 'low_volume', factor, 1),
        burst_above_recent_ratio => $burst_above_recent_ratio * if(rule_name = 'recent', factor, 1),
        burst_above_velocity => $burst_above_velocity * if(rule_name = 'velocity', factor, 1)
    ) AS new_confidence
    FROM rule_sets
), rescored AS (
    SELECT *, reliability_score(
        new_confidence, review_count, unique_users, rating_outlier, helpful_outlier,
        repeat_reviewer_ratio,
        few_reviewers_below => $few_reviewers_below * if(rule_name = 'few_reviewers', factor, 1)
    ) AS new_reliability
    FROM confident
)
SELECT product_store, rule_name, setting,
       count(*) AS product_count,
       count_if(abs(new_confidence - confidence_score) > 1e-9
                OR abs(new_reliability - reliability_score) > 1e-9) AS changed_count,
       avg(new_confidence) AS avg_confidence,
       avg(new_reliability) AS avg_reliability
FROM rescored
GROUP BY product_store, rule_name, setting
