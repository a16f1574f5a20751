-- The exact numbers that approx_unique_reviewers estimates.
SELECT parent_asin, count(*) AS row_count, count(DISTINCT [user_id]) AS approx_users
FROM reviews WHERE parent_asin IS NOT NULL GROUP BY parent_asin
