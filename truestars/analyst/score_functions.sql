CREATE OR REPLACE TEMPORARY FUNCTION clip(number DOUBLE, low DOUBLE, high DOUBLE) RETURNS DOUBLE
COMMENT 'The number limited to a range. NULL stays NULL.'
RETURN if(number IS NULL, NULL, least(greatest(number, low), high));

CREATE OR REPLACE TEMPORARY FUNCTION confidence_score(
    avg_rating DOUBLE,
    review_count BIGINT,
    unique_users BIGINT,
    verified_ratio DOUBLE,
    review_age_days DOUBLE,
    rating_outlier BOOLEAN,
    helpful_outlier BOOLEAN,
    helpful_votes DOUBLE DEFAULT 0,
    verified_purchases BIGINT DEFAULT 0,
    repeat_reviewer_ratio DOUBLE DEFAULT 0,
    recent_review_ratio DOUBLE DEFAULT 0,
    review_velocity DOUBLE DEFAULT 0,
    $confidence_rules
) RETURNS DOUBLE
COMMENT 'The mean rating, raised by signs of honest reviewing and lowered by signs of manipulation.'
RETURN clip(
    coalesce(finite_or_null(avg_rating), 0)
    + helpful_weight * log1p(greatest(finite_or_null(helpful_votes), 0))
    + verified_weight * log1p(greatest(verified_purchases, 0))
    + if(unique_users > diverse_above_users, reward, 0)
    + if(finite_or_null(verified_ratio) > verified_above_ratio, reward, 0)
    + if(finite_or_null(review_age_days) > established_after_days, reward, 0)
    - if(review_count < low_volume_below, low_volume_penalty, 0)
    - repeat_weight * finite_or_null(repeat_reviewer_ratio)
    - if(finite_or_null(recent_review_ratio) > burst_above_recent_ratio
         AND finite_or_null(review_velocity) > burst_above_velocity, burst_penalty, 0)
    - (if(rating_outlier, outlier_penalty, 0) + if(helpful_outlier, outlier_penalty, 0)),
    0, max_score);

CREATE OR REPLACE TEMPORARY FUNCTION reliability_score(
    confidence DOUBLE,
    review_count BIGINT,
    unique_users BIGINT,
    rating_outlier BOOLEAN,
    helpful_outlier BOOLEAN,
    repeat_reviewer_ratio DOUBLE DEFAULT 0,
    $reliability_rules
) RETURNS DOUBLE
COMMENT 'What remains of a confidence score once doubtful evidence is discounted.'
RETURN clip(
    finite_or_null(confidence) * CASE
        WHEN review_count = 1 THEN single_review_share
        WHEN rating_outlier OR helpful_outlier OR unique_users < few_reviewers_below THEN 0
        ELSE 1 - clip(finite_or_null(repeat_reviewer_ratio), 0, 1)
    END,
    0, max_score);
