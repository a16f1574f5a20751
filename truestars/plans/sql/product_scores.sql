-- uses: listed_kept_reviews as scoring_input, scored_populations
SELECT * EXCLUDE (population, raw_votes) FROM scored_populations
