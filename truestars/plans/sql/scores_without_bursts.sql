-- uses: kept_reviews_with_and_without_bursts as scoring_input, scored_populations
SELECT s.parent_asin, s.review_count, coalesce(b.days, 0) AS burst_days,
       coalesce(b.reviews, 0)::BIGINT AS burst_reviews,
       s.confidence_score, s.reliability_score, again.confidence_score AS new_confidence_score,
       again.reliability_score AS new_reliability_score
FROM scored_populations s
LEFT JOIN scored_populations again
  ON again.parent_asin = s.parent_asin AND again.population = 'without_bursts'
LEFT JOIN (
    SELECT parent_asin, count(*) AS days, sum(review_count) AS reviews
    FROM daily_review_bursts GROUP BY parent_asin
) b ON b.parent_asin = s.parent_asin
WHERE s.population = 'default'
