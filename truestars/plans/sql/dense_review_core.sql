-- uses: review_links
WITH RECURSIVE peeled(user_id, parent_asin, settled) AS (
    SELECT *, false FROM review_links
    UNION ALL
    SELECT user_id, parent_asin, bool_and(stays) OVER ()
    FROM (
        SELECT *, least(count(*) OVER (PARTITION BY user_id),
                        count(*) OVER (PARTITION BY parent_asin)) >= 4 AS stays
        FROM peeled WHERE NOT settled
    )
    QUALIFY stays
)
SELECT node_type, node_id, count(*) AS core_degree
FROM (
    SELECT unnest(['user', 'product']) AS node_type, unnest([user_id, parent_asin]) AS node_id
    FROM peeled WHERE settled
)
GROUP BY ALL
