-- uses: product_scores
SELECT parent_asin, coalesce(avg_rating, 0) AS base,
       0.1 * ln(1 + greatest(helpful_votes, 0)) AS helpful_bonus,
       0.2 * ln(1 + verified_purchases) AS verified_bonus,
       if(unique_users > 10, 0.5, 0)::DOUBLE AS diversity_reward,
       if(verified_ratio > 0.7, 0.5, 0)::DOUBLE AS verified_reward,
       if(review_age_days > 365, 0.5, 0)::DOUBLE AS longevity_reward,
       if(review_count < 5, 1, 0)::DOUBLE AS low_volume_penalty,
       2 * repeat_reviewer_ratio AS repeat_penalty,
       if(recent_review_ratio > 0.8 AND review_velocity > 10, 0.5, 0)::DOUBLE AS burst_penalty,
       (rating_outlier::INT + helpful_outlier::INT) / 2 AS outlier_penalty,
       confidence_score,
       CASE WHEN review_count = 1 THEN 'single_review' WHEN rating_outlier OR helpful_outlier THEN 'outlier'
            WHEN unique_users < 3 THEN 'few_reviewers' ELSE 'scaled' END AS reliability_rule,
       reliability_score
FROM product_scores
