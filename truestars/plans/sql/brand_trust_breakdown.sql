-- uses: review_trust_parts, clean_meta
SELECT product_store, count(*) AS review_count, count(DISTINCT author) / count(*) AS diversity,
       avg(substance) AS content_score, avg(agrees) AS consistency,
       list_avg([diversity, content_score, consistency]) AS trust_score
FROM review_trust_parts JOIN clean_meta USING (parent_asin) GROUP BY product_store
