-- uses: review_links
SELECT parent_asin, count(*) AS reviewer_count, avg(breadth) AS avg_products_reviewed,
       avg((breadth = 1)::INT) AS one_product_share
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS breadth FROM review_links)
GROUP BY parent_asin
