-- uses: typed_reviews
SELECT date_trunc('month', arrived_at)::DATE AS arrival_month, count(*) AS review_count,
       count(*) FILTER (waited < 0) AS future_dated_count, count(*) FILTER (waited > 168) AS late_count,
       median(waited) FILTER (waited >= 0) AS median_hours,
       quantile_cont(waited, 0.99) FILTER (waited >= 0) AS p99_hours
FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(written_at)) / 3600000000 AS waited FROM typed_reviews)
WHERE written_at IS NOT NULL GROUP BY ALL
