-- uses: keyed_kept_reviews as scoring_input, scored_populations
SELECT parent_asin, review_count, review_age_days, recent_review_ratio, review_velocity
FROM scored_populations
