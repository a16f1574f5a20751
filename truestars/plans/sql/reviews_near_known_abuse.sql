-- uses: typed_reviews
WITH judged AS (
    SELECT review_seq, parent_asin, user_id, written_at, "timestamp" AS ms, is_abusive
    FROM typed_reviews LEFT JOIN moderation_verdicts USING (review_seq)
    WHERE written_at IS NOT NULL
), on_product AS (
    SELECT r.review_seq, a.review_seq AS product_abuse_seq, r.ms - a.ms AS product_gap_ms
    FROM judged r JOIN judged a ON a.parent_asin = r.parent_asin
    WHERE a.is_abusive AND abs(r.ms - a.ms) <= 3 * 86400000
    QUALIFY row_number() OVER (
        PARTITION BY r.review_seq ORDER BY abs(r.ms - a.ms), a.ms, a.review_seq DESC) = 1
), by_account AS (
    SELECT r.review_seq, a.review_seq AS account_abuse_seq, r.ms - a.ms AS account_gap_ms
    FROM judged r JOIN judged a ON a.user_id = r.user_id
    WHERE a.is_abusive AND a.ms <= r.ms
    QUALIFY row_number() OVER (PARTITION BY r.review_seq ORDER BY a.ms DESC, a.review_seq DESC) = 1
)
SELECT review_seq, parent_asin, user_id, written_at AS date_reviewed,
       product_abuse_seq, product_gap_ms, account_abuse_seq, account_gap_ms
FROM judged LEFT JOIN on_product USING (review_seq) LEFT JOIN by_account USING (review_seq)
WHERE is_abusive IS NULL AND coalesce(product_abuse_seq, account_abuse_seq) IS NOT NULL
