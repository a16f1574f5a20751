-- uses: review_trust_parts
SELECT parent_asin, count(*) AS review_count, count(DISTINCT author) / count(*) AS diversity,
       avg(substance) AS content_score, avg(agrees) AS consistency,
       list_avg([diversity, content_score, consistency]) AS trust_score
FROM review_trust_parts WHERE parent_asin IS NOT NULL GROUP BY parent_asin
