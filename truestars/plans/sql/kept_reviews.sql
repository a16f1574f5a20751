-- uses: typed_reviews
SELECT * FROM typed_reviews
QUALIFY row_number() OVER (PARTITION BY user_id, coalesce(text, '') ORDER BY review_seq) = 1
