-- uses: kept_reviews
SELECT parent_asin, unnest(['zscore', 'iqr', 'none']) AS outlier_method, n AS review_count,
       unnest([spread > 0 AND abs(n - mean) > 3 * spread,
               n < q1 - 1.5 * (q3 - q1) OR n > q3 + 1.5 * (q3 - q1), false]) AS is_outlier
FROM (
    SELECT *, avg(n) OVER () AS mean, stddev_pop(n) OVER () AS spread,
           quantile_cont(n, 0.25) OVER () AS q1, quantile_cont(n, 0.75) OVER () AS q3
    FROM (SELECT parent_asin, count(*) AS n FROM kept_reviews WHERE parent_asin IS NOT NULL GROUP BY ALL)
)
