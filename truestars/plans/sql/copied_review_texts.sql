-- uses: review_words
SELECT min(review_seq) AS first_review_seq, array_to_string(words, ' ') AS copied_text,
       count(*) AS review_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT parent_asin) AS product_count
FROM review_words WHERE len(words) >= 5 GROUP BY words HAVING user_count >= 2
