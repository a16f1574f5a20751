-- uses: product_scores
SELECT review_seq, parent_asin, row_number() OVER timeline AS review_no, written_at AS date_reviewed,
       stars AS user_rating,
       avg(stars) OVER (timeline ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_avg_rating,
       (epoch_ms(written_at) - epoch_ms(lag(written_at) OVER timeline)) // 1000 AS seconds_since_previous,
       confidence_score, reliability_score
FROM kept_reviews JOIN product_scores USING (parent_asin)
WINDOW timeline AS (PARTITION BY parent_asin ORDER BY written_at NULLS LAST, review_seq)
