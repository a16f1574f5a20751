-- uses: listed_kept_reviews as scoring_input, scored_populations
SELECT parent_asin, raw_votes, helpful_votes, avg_rating, rating_outlier, helpful_outlier
FROM scored_populations
