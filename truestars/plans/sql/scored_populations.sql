-- All features and scores of the table scoring_input, which the using statement defines: kept
-- reviews of listed products, each with its as_of time and the population that it is judged in.
WITH measured AS (
    SELECT population, parent_asin, count(*) AS review_count, count(stars) AS rated,
           coalesce(sum(helpful_vote), 0)::BIGINT AS raw_votes,
           count(*) FILTER (verified_purchase) AS verified_purchases,
           avg(stars) AS avg_rating, stddev_pop(stars) AS deviation, min(stars) = max(stars) AS constant,
           skewness(stars) AS skew, kurtosis(stars) AS kurt,
           floor((epoch_ms(as_of) - epoch_ms(min(written_at))) / 86400000)::BIGINT AS review_age_days,
           count(*) FILTER (written_at >= as_of - INTERVAL 90 DAY) / count(*) AS recent_review_ratio,
           count(DISTINCT user_id) + max((user_id IS NULL)::INT) AS unique_users,
           count(DISTINCT user_id) FILTER (by_same_user > 1) AS repeaters
    FROM (
        SELECT *, count(*) OVER (PARTITION BY population, parent_asin, user_id) AS by_same_user
        FROM scoring_input
    )
    GROUP BY population, as_of, parent_asin
), capped AS (
    SELECT *, least(raw_votes, quantile_cont(raw_votes::DOUBLE, 0.99) OVER everyone) AS helpful_votes,
           verified_purchases / review_count AS verified_ratio,
           repeaters / unique_users AS repeat_reviewer_ratio,
           CASE WHEN review_age_days > 0 THEN review_count / (review_age_days / 30) END AS review_velocity,
           coalesce(abs(avg_rating - avg(avg_rating) OVER everyone)
                    > 3 * nullif(stddev_pop(avg_rating) OVER everyone, 0), false) AS rating_outlier
    FROM measured WINDOW everyone AS (PARTITION BY population)
), flagged AS (
    SELECT *, helpful_votes NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS helpful_outlier
    FROM (
        SELECT *, quantile_cont(helpful_votes, 0.25) OVER (PARTITION BY population) AS q1,
               quantile_cont(helpful_votes, 0.75) OVER (PARTITION BY population) AS q3
        FROM capped
    )
), confident AS (
    SELECT *, least(5, greatest(0,
        coalesce(avg_rating, 0) + 0.1 * ln(1 + greatest(helpful_votes, 0))
        + 0.2 * ln(1 + verified_purchases) - 2 * repeat_reviewer_ratio
        + if(unique_users > 10, 0.5, 0) + if(verified_ratio > 0.7, 0.5, 0)
        + if(review_age_days > 365, 0.5, 0) - if(review_count < 5, 1, 0)
        - if(rating_outlier, 0.5, 0) - if(helpful_outlier, 0.5, 0)
        - if(recent_review_ratio > 0.8 AND review_velocity > 10, 0.5, 0))) AS confidence_score
    FROM flagged
)
SELECT population, parent_asin, raw_votes, helpful_votes, verified_purchases, review_count,
       verified_ratio, avg_rating, if(review_count = 1, 0, deviation) AS rating_std,
       CASE WHEN review_count = 1 THEN 0 WHEN rated < review_count THEN NULL
            WHEN constant OR review_count = 2 OR abs(skew) < 1e-9 THEN 0 ELSE skew END AS rating_skew,
       CASE WHEN review_count = 1 THEN 0 WHEN rated < review_count THEN NULL WHEN constant THEN 0
            WHEN review_count = 2 THEN -2 WHEN review_count = 3 THEN -1.5
            WHEN abs(kurt) < 1e-9 THEN 0 ELSE kurt END AS rating_kurtosis,
       rating_outlier, helpful_outlier, review_age_days, recent_review_ratio, review_velocity,
       unique_users, repeat_reviewer_ratio, unique_users AS user_products_reviewed, confidence_score,
       CASE WHEN review_count = 1 THEN 0.25 * confidence_score
            WHEN rating_outlier OR helpful_outlier OR unique_users < 3 THEN 0
            ELSE confidence_score * (1 - repeat_reviewer_ratio) END AS reliability_score
FROM confident
