-- uses: listing_versions
WITH steps AS (
    SELECT parent_asin, valid_from, new_price,
           lag(new_price) OVER (PARTITION BY parent_asin ORDER BY valid_from NULLS FIRST) AS old_price
    FROM (SELECT *, CASE WHEN NOT is_deleted AND amount > 0 THEN amount END AS new_price FROM listing_versions)
    QUALIFY new_price IS DISTINCT FROM old_price
)
SELECT *, lead(valid_from) OVER (PARTITION BY parent_asin ORDER BY valid_from NULLS FIRST) AS valid_to
FROM steps
