-- uses: review_words
SELECT review_seq, parent_asin, coalesce(total, 0)::BIGINT AS sentiment_score,
       ['negative', 'neutral', 'positive'][sign(total) + 2] AS sentiment,
       ['negative', 'neutral', 'positive'][sign(stars - 3) + 2] AS rating_polarity,
       sentiment = rating_polarity AS is_consistent
FROM review_words LEFT JOIN (
    SELECT review_seq, sum(polarity) AS total
    FROM (SELECT review_seq, unnest(words) AS word FROM review_words) JOIN sentiment_lexicon USING (word)
    GROUP BY review_seq
) USING (review_seq)
