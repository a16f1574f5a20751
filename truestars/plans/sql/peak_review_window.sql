-- uses: dated_reviews
SELECT parent_asin, count(*) AS dated_count, first(written_at ORDER BY inside DESC, written_at) AS peak_start,
       max(inside) AS peak_count, max(inside) / count(*) AS peak_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY parent_asin ORDER BY "timestamp"
        RANGE BETWEEN CURRENT ROW AND 604799999 FOLLOWING) AS inside
    FROM dated_reviews
)
GROUP BY parent_asin
