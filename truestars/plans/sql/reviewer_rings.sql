-- uses: lockstep_reviewer_pairs
WITH RECURSIVE ties AS (
    SELECT unnest([user_a, user_b]) AS user_id, unnest([user_b, user_a]) AS partner
    FROM lockstep_reviewer_pairs
), reachable(user_id, origin) AS (
    SELECT user_id, user_id FROM ties
    UNION
    SELECT partner, origin FROM reachable JOIN ties USING (user_id) WHERE origin < partner
)
SELECT user_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size, tie_count
FROM (SELECT user_id, min(origin) AS ring_id FROM reachable GROUP BY user_id)
JOIN (SELECT user_id, count(*) AS tie_count FROM ties GROUP BY user_id) USING (user_id)
QUALIFY ring_size >= 3
