-- uses: typed_reviews
WITH usable AS (
    SELECT date_trunc('hour', written_at) AS hour_start, max(written_at) OVER (
        ORDER BY arrived_at::DATE - DATE '1970-01-01' RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM typed_reviews WHERE written_at <= arrived_at
), per_hour AS (
    SELECT close_after_hours, count(*) AS total,
           count(*) FILTER (hour_start + to_hours(close_after_hours + 1) <= latest) AS late
    FROM usable, unnest([0, 6, 24, 72, 168, 720, 2160, 8760]) delays(close_after_hours)
    GROUP BY close_after_hours, hour_start
)
SELECT close_after_hours::BIGINT AS close_after_hours, sum(total - late)::BIGINT AS counted_rows,
       sum(late)::BIGINT AS late_rows, sum(late) / sum(total) AS late_share, count(*) AS "hours",
       count(*) FILTER (late > 0 AND late < total) AS incomplete_hours,
       count(*) FILTER (late = total) AS missed_hours
FROM per_hour GROUP BY close_after_hours
