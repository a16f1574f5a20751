-- uses: clean_reviews, scored_listings
SELECT product_store,
       row_number() OVER (PARTITION BY product_store ORDER BY coalesce(r.helpful_votes, 0) DESC, review_seq)
           AS example_rank,
       review_seq, parent_asin, review_text, user_rating, coalesce(r.helpful_votes, 0) AS helpful_votes,
       confidence_score,
       CASE WHEN confidence_score >= 4 THEN 'high' WHEN confidence_score >= 2.5 THEN 'medium'
            ELSE 'low' END AS badge
FROM clean_reviews r JOIN scored_listings USING (parent_asin)
WHERE review_text <> ''
QUALIFY example_rank <= 3
