-- uses: plain_texts
SELECT meta_seq, parent_asin, coalesce(bullets, []) AS product_features
FROM product_meta LEFT JOIN (
    SELECT meta_seq, list(coalesce(plain, '') ORDER BY place) AS bullets
    FROM (
        SELECT meta_seq, unnest(features) AS raw, generate_subscripts(features, 1) AS place
        FROM product_meta
    ) LEFT JOIN plain_texts USING (raw)
    GROUP BY meta_seq
) USING (meta_seq)
