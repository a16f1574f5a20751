-- uses: keyed_kept_reviews as scoring_input, scored_populations
SELECT parent_asin, review_count, avg_rating, rating_std, rating_skew, rating_kurtosis
FROM scored_populations
