SELECT review_seq, meta_seq, parent_asin, user_id, helpful_vote, r.title AS title_x, m.title AS title_y,
       store, price
FROM reviews r LEFT JOIN product_meta m USING (parent_asin)
