-- uses: clean_reviews
SELECT parent_asin, page_no,
       list(review_seq ORDER BY review_seq) AS review_seq,
       list(user_id ORDER BY review_seq) AS user_id,
       list(user_rating ORDER BY review_seq) AS user_rating,
       list(review_text ORDER BY review_seq) AS review_text,
       list(date_reviewed ORDER BY review_seq) AS date_reviewed,
       list(verified_purchases ORDER BY review_seq) AS verified_purchases,
       coalesce(sum(helpful_votes), 0)::BIGINT AS helpful_votes
FROM (
    SELECT *, (row_number() OVER (PARTITION BY parent_asin ORDER BY review_seq) + 499) // 500 AS page_no
    FROM clean_reviews WHERE parent_asin IS NOT NULL
)
GROUP BY parent_asin, page_no
