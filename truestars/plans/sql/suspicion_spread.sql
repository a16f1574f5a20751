-- uses: review_links
WITH RECURSIVE marked AS (
    SELECT DISTINCT user_id, 1::DOUBLE AS mark
    FROM reviews JOIN moderation_verdicts USING (review_seq) WHERE is_abusive
), spread(step, user_id, parent_asin, mark, of_product, of_user) AS (
    SELECT 0, user_id, parent_asin, coalesce(mark, 0), NULL::DOUBLE, coalesce(mark, 0)
    FROM review_links LEFT JOIN marked USING (user_id)
    UNION ALL
    SELECT step + 1, user_id, parent_asin, mark, mean,
           0.15 * mark + 0.85 * avg(mean) OVER (PARTITION BY user_id)
    FROM (SELECT *, avg(of_user) OVER (PARTITION BY parent_asin) AS mean FROM spread WHERE step < 10)
)
SELECT node_type, node_id, max(level) AS suspicion
FROM (
    SELECT unnest(['user', 'product']) AS node_type, unnest([user_id, parent_asin]) AS node_id,
           unnest([of_user, of_product]) AS level
    FROM spread WHERE step = 10
)
GROUP BY ALL
