-- uses: kept_reviews_by_either_key as scoring_input, scored_populations
SELECT v.parent_asin, v.review_count, v.confidence_score, v.reliability_score,
       d.review_count AS default_review_count, d.confidence_score AS default_confidence_score,
       d.reliability_score AS default_reliability_score
FROM scored_populations v
LEFT JOIN scored_populations d ON d.parent_asin = v.parent_asin AND d.population = 'default'
WHERE v.population = 'variant'
