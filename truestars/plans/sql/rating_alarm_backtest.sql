-- uses: typed_reviews
WITH RECURSIVE settings AS (
    FROM unnest([0.25, 0.5, 1]::DOUBLE[]) slacks(slack), unnest([2.5, 5, 10]::DOUBLE[]) limits(alarm_limit)
), daily AS MATERIALIZED (
    SELECT parent_asin, count(*) AS n, sum(stars) AS s, bool_or(is_abusive) AS is_abusive,
           row_number() OVER earlier AS step,
           CASE WHEN sum(count(*)) OVER earlier >= 10
                THEN sum(sum(stars)) OVER earlier / sum(count(*)) OVER earlier END AS baseline
    FROM typed_reviews LEFT JOIN moderation_verdicts USING (review_seq)
    WHERE parent_asin IS NOT NULL AND stars BETWEEN 1 AND 5
    GROUP BY parent_asin, arrived_at::DATE
    WINDOW earlier AS (
        PARTITION BY parent_asin ORDER BY arrived_at::DATE ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), sums AS (
    SELECT slack, alarm_limit, parent_asin, step, is_abusive, 0::DOUBLE AS up, 0::DOUBLE AS down, false AS rings
    FROM daily, settings WHERE step = 1
    UNION ALL
    SELECT slack, alarm_limit, d.parent_asin, d.step, d.is_abusive,
           greatest(0, if(rings, 0, up) + s - n * (baseline + slack)) AS new_up,
           greatest(0, if(rings, 0, down) - s + n * (baseline - slack)) AS new_down,
           round(greatest(new_up, new_down), 9) > alarm_limit
    FROM sums JOIN daily d ON d.parent_asin = sums.parent_asin AND d.step = sums.step + 1
)
SELECT slack, alarm_limit, count(parent_asin) AS alarm_count, count(DISTINCT parent_asin) AS alarmed_products,
       count(is_abusive) AS judged_alarms, count(*) FILTER (is_abusive) AS confirmed_alarms,
       confirmed_alarms / nullif(judged_alarms, 0) AS confirmed_share,
       confirmed_alarms / nullif((SELECT count(*) FROM daily WHERE is_abusive), 0) AS caught_share
FROM settings LEFT JOIN (FROM sums WHERE rings) USING (slack, alarm_limit)
GROUP BY slack, alarm_limit
