CREATE OR REPLACE TEMPORARY FUNCTION $name($rules) RETURNS TABLE
COMMENT 'All products with their features, and both scores under the given rule values.'
RETURN
SELECT *, reliability_score(
    confidence_score, review_count, unique_users, rating_outlier, helpful_outlier,
    repeat_reviewer_ratio, $reliability_rules
) AS reliability_score
FROM (
    SELECT *, confidence_score(
        avg_rating, review_count, unique_users, verified_ratio, review_age_days, rating_outlier,
        helpful_outlier, helpful_votes, verified_purchases, repeat_reviewer_ratio,
        recent_review_ratio, review_velocity, $confidence_rules
    ) AS confidence_score
    FROM ${name}_features
);
