-- uses: kept_reviews
WITH RECURSIVE estimates(step, user_id, parent_asin, opinion, worth, trust) AS (
    SELECT 0, user_id, parent_asin, avg(stars), NULL::DOUBLE, 1::DOUBLE
    FROM kept_reviews WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND stars BETWEEN 1 AND 5
    GROUP BY user_id, parent_asin
    UNION ALL
    SELECT step + 1, user_id, parent_asin, opinion, new_worth,
           1 / (1 + avg((opinion - new_worth) ** 2) OVER (PARTITION BY user_id))
    FROM (
        SELECT *, sum(trust * opinion) OVER product / sum(trust) OVER product AS new_worth
        FROM estimates WHERE step < 10 WINDOW product AS (PARTITION BY parent_asin)
    )
)
SELECT node_type, node_id, count(*) AS opinion_count, max(estimate) AS score
FROM (
    SELECT unnest(['user', 'product']) AS node_type, unnest([user_id, parent_asin]) AS node_id,
           unnest([trust, worth]) AS estimate
    FROM estimates WHERE step = 10
)
GROUP BY ALL
