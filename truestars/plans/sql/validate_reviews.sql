SELECT review_seq, rule_name
FROM (
    SELECT review_seq, unnest([
        CASE WHEN parent_asin IS NULL THEN 'missing_product' END,
        CASE WHEN parent_asin IS NOT NULL AND listed IS NULL THEN 'unknown_product' END,
        CASE WHEN coalesce(user_id, '') = '' THEN 'missing_user' END,
        CASE WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'bad_rating' END,
        CASE WHEN regexp_full_match(coalesce(text, ''), '[\pZ\t-\r\x1c-\x1f\x85]*')
             THEN 'blank_text' END,
        CASE WHEN "timestamp" IS NULL OR "timestamp" < 946684800000
               OR "timestamp"::HUGEINT * 1000 > epoch_us(received_at) THEN 'bad_time' END,
        CASE WHEN helpful_vote IS NULL OR helpful_vote < 0 THEN 'bad_votes' END
    ]) AS rule_name
    FROM reviews
    LEFT JOIN (SELECT DISTINCT parent_asin, true AS listed FROM product_meta) USING (parent_asin)
)
WHERE rule_name IS NOT NULL
