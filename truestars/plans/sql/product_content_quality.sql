-- uses: review_content_quality
SELECT parent_asin, count(*) AS review_count, avg(is_short::INT) AS short_share,
       avg(is_duplicate::INT) AS duplicate_share, median(word_count)::DOUBLE AS median_words,
       avg(richness) AS avg_richness, avg(if(is_short OR is_duplicate, 0, richness)) AS content_score
FROM review_content_quality WHERE parent_asin IS NOT NULL GROUP BY parent_asin
