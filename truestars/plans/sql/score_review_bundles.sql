-- uses: parse_date_lists
WITH counted AS (
    SELECT bundle_id, parent_asin, coalesce(list_sum(helpful_votes), 0)::DOUBLE AS votes,
           coalesce(len(list_filter(verified_purchases, lambda v: v)), 0) AS verified,
           coalesce(len(review_text), 0) AS review_count, user_rating::DOUBLE[] AS ratings,
           coalesce(len(user_rating), 0) AS n, parsed_dates,
           floor((1735689600000 - epoch_ms(first_date)) / 86400000)::BIGINT AS review_age_days,
           coalesce(users, 0) AS unique_users, coalesce(repeaters / users, 0) AS repeat_reviewer_ratio
    FROM review_bundles JOIN parse_date_lists USING (bundle_id) LEFT JOIN (
        SELECT bundle_id, count(*) AS users, count(*) FILTER (written > 1) AS repeaters
        FROM (
            SELECT bundle_id, author, count(author) AS written
            FROM (SELECT bundle_id, unnest(user_id) AS author FROM review_bundles) GROUP BY ALL
        )
        GROUP BY bundle_id
    ) USING (bundle_id)
), measured AS (
    SELECT *, verified / nullif(review_count, 0) AS verified_ratio, list_avg(ratings) AS avg_rating,
           list_count(ratings) < n AS has_null, list_min(ratings) = list_max(ratings) AS constant,
           coalesce(len(list_filter(parsed_dates, lambda d: d >= TIMESTAMP '2024-10-03'))
                    / nullif(len(parsed_dates), 0), 0) AS recent_review_ratio,
           CASE WHEN review_age_days > 0 THEN review_count / (review_age_days / 30) END AS review_velocity,
           quantile_cont(votes, 0.25) OVER () AS q1, quantile_cont(votes, 0.75) OVER () AS q3
    FROM counted
), flagged AS (
    SELECT *, votes NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS helpful_outlier,
           coalesce(abs(avg_rating - avg(avg_rating) OVER ())
                    > 3 * nullif(stddev_pop(avg_rating) OVER (), 0), false) AS rating_outlier
    FROM measured
)
SELECT bundle_id, parent_asin, votes AS helpful_votes, verified AS verified_purchases, review_count,
       verified_ratio, avg_rating, if(n <= 1, 0, list_stddev_pop(ratings)) AS rating_std,
       CASE WHEN n <= 1 THEN 0 WHEN has_null THEN NULL WHEN constant OR n = 2 THEN 0
            ELSE list_skewness(ratings) END AS rating_skew,
       CASE WHEN n <= 1 THEN 0 WHEN has_null THEN NULL WHEN constant THEN 0 WHEN n = 2 THEN -2
            WHEN n = 3 THEN -1.5 ELSE list_kurtosis(ratings) END AS rating_kurtosis,
       rating_outlier, helpful_outlier, review_age_days, recent_review_ratio, review_velocity,
       unique_users, repeat_reviewer_ratio, unique_users AS user_products_reviewed,
       least(5, greatest(0,
           coalesce(avg_rating, 0) + 0.1 * ln(1 + greatest(votes, 0)) + 0.2 * ln(1 + verified)
           - 2 * repeat_reviewer_ratio + if(unique_users > 10, 0.5, 0) + if(verified_ratio > 0.7, 0.5, 0)
           + if(review_age_days > 365, 0.5, 0) - if(review_count < 5, 1, 0)
           - if(rating_outlier, 0.5, 0) - if(helpful_outlier, 0.5, 0)
           - if(recent_review_ratio > 0.8 AND review_velocity > 10, 0.5, 0))) AS confidence_score,
       CASE WHEN review_count = 1 THEN 0.25 * confidence_score
            WHEN rating_outlier OR helpful_outlier OR unique_users < 3 THEN 0
            ELSE confidence_score * (1 - repeat_reviewer_ratio) END AS reliability_score
FROM flagged
