-- uses: kept_reviews_with_and_without_rings as scoring_input, scored_populations
SELECT s.parent_asin, s.review_count,
       (SELECT count(*) FROM kept_reviews k JOIN reviewer_rings USING (user_id)
        WHERE k.parent_asin = s.parent_asin) AS ring_reviews,
       s.confidence_score, s.reliability_score, again.confidence_score AS new_confidence_score,
       again.reliability_score AS new_reliability_score
FROM scored_populations s LEFT JOIN scored_populations again
  ON again.parent_asin = s.parent_asin AND again.population = 'without_rings'
WHERE s.population = 'default'
