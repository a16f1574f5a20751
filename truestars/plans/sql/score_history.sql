-- uses: kept_reviews_each_new_year as scoring_input, scored_populations
SELECT s.population AS as_of_date, s.parent_asin, s.review_count, s.avg_rating, s.review_age_days,
       s.confidence_score, s.reliability_score, earlier.confidence_score AS previous_confidence
FROM scored_populations s LEFT JOIN scored_populations earlier
  ON earlier.parent_asin = s.parent_asin AND year(earlier.population) = year(s.population) - 1
