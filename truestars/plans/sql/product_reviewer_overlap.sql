-- uses: review_links
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY parent_asin) AS total FROM review_links)
SELECT a.parent_asin AS product_a, b.parent_asin AS product_b, count(*) AS shared_reviewers,
       a.total AS reviewers_a, b.total AS reviewers_b,
       count(*) / (a.total + b.total - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.parent_asin < b.parent_asin
GROUP BY a.parent_asin, b.parent_asin, a.total, b.total HAVING count(*) >= 3
