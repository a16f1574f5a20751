-- uses: kept_reviews
WITH fates AS (
    SELECT 'reviews' AS source_table,
           CASE WHEN review_seq NOT IN (SELECT review_seq FROM kept_reviews) THEN 'duplicate'
                WHEN parent_asin IS NULL THEN 'null_key'
                WHEN parent_asin IN (SELECT parent_asin FROM product_meta) THEN 'kept'
                ELSE 'unmatched' END AS outcome,
           1 AS n
    FROM reviews
    UNION ALL
    SELECT 'product_meta',
           CASE WHEN parent_asin IS NULL THEN 'null_key'
                WHEN meta_seq > min(meta_seq) OVER (PARTITION BY parent_asin) THEN 'duplicate'
                WHEN parent_asin IN (SELECT parent_asin FROM kept_reviews) THEN 'kept'
                ELSE 'unmatched' END,
           1
    FROM product_meta
    UNION ALL
    SELECT source_table, unnest(['duplicate', 'null_key', 'unmatched', 'kept']), 0
    FROM (VALUES ('reviews'), ('product_meta')) AS sources(source_table)
)
SELECT source_table, outcome, sum(n)::BIGINT AS row_count FROM fates GROUP BY ALL
