-- uses: review_words
SELECT review_seq, parent_asin, len(words) AS word_count, len(list_distinct(words)) AS distinct_words,
       if(word_count = 0, 0, distinct_words / word_count) AS richness, word_count < 5 AS is_short,
       word_count > 0 AND count(*) OVER (PARTITION BY words) > 1 AS is_duplicate
FROM review_words
