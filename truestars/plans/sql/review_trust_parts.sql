-- uses: review_content_quality, lexicon_sentiment_check
SELECT k.parent_asin, [user_id] AS author, if(is_short OR is_duplicate, 0, richness) AS substance,
       is_consistent::INT AS agrees
FROM kept_reviews k
JOIN review_content_quality USING (review_seq)
JOIN lexicon_sentiment_check USING (review_seq)
