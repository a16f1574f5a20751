-- uses: scored_listings
SELECT product_store, count(*) AS product_count, sum(s.review_count)::BIGINT AS review_count,
       avg(confidence_score) AS avg_confidence, avg(reliability_score) AS avg_reliability,
       sum(confidence_score * s.review_count) / sum(s.review_count) AS weighted_confidence,
       weighted_confidence / 5 AS normalized_confidence
FROM scored_listings s GROUP BY product_store
