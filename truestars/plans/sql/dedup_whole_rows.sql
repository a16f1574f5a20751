SELECT min(review_seq) AS review_seq, parent_asin, user_id, rating, title, text, images, "timestamp",
       helpful_vote, verified_purchase, count(*) AS copies
FROM reviews GROUP BY ALL
