-- uses: product_scores
WITH confident AS (
    SELECT *, coalesce(helpful_vote, 0)::DOUBLE AS own_votes,
           if(verified_purchase, 1, 0)::BIGINT AS own_verified,
           least(5, greatest(0,
               coalesce(avg_rating, 0) + 0.1 * ln(1 + greatest(own_votes, 0)) + 0.2 * ln(1 + own_verified)
               + if(unique_users > 10, 0.5, 0) + if(verified_ratio > 0.7, 0.5, 0)
               + if(review_age_days > 365, 0.5, 0) - if(review_count < 5, 1, 0)
               - if(rating_outlier, 0.5, 0) - if(helpful_outlier, 0.5, 0))) AS own_confidence
    FROM kept_reviews JOIN product_scores USING (parent_asin)
)
SELECT review_seq, parent_asin, own_votes AS helpful_votes, own_verified AS verified_purchases,
       avg_rating, own_confidence AS confidence_score,
       CASE WHEN review_count = 1 THEN 0.25 * own_confidence
            WHEN rating_outlier OR helpful_outlier OR unique_users < 3 THEN 0
            ELSE own_confidence END AS reliability_score
FROM confident
