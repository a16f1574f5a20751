-- uses: kept_reviews
SELECT *, 'default' AS population, TIMESTAMP '2025-01-01' AS as_of
FROM kept_reviews WHERE parent_asin IS NOT NULL
