-- uses: product_scores, clean_meta
SELECT parent_asin, product_store, product_price, price_unavailable, review_count, avg_rating,
       verified_ratio, helpful_votes,
       CASE WHEN avg_rating IS NOT NULL
            THEN least(5, greatest(0, ln(1 + review_count) * avg_rating)) END AS confidence_score,
       review_count < 5 AS low_volume_flag,
       round_even(recent_review_ratio * 1000, 0) / 1000 AS recent_review_ratio,
       round_even(review_velocity * 1000, 0) / 1000 AS review_velocity
FROM product_scores JOIN clean_meta USING (parent_asin)
