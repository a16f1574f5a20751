-- uses: typed_reviews
SELECT *, as_of::DATE AS population
FROM (
    SELECT *, unnest(range(TIMESTAMP '2020-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 YEAR)) AS as_of
    FROM typed_reviews
)
WHERE arrived_at <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, user_id, coalesce(text, '') ORDER BY review_seq) = 1
    AND parent_asin IN (SELECT parent_asin FROM product_meta)
