-- uses: keyed_kept_reviews as scoring_input, scored_populations
SELECT parent_asin, review_count, verified_purchases, verified_ratio, unique_users,
       repeat_reviewer_ratio, user_products_reviewed
FROM scored_populations
