-- uses: kept_reviews, majority_labels
SELECT parent_asin, count(*) AS labeled_count, count(*) FILTER (said = rated) AS consistent_count,
       count(*) FILTER (said * rated = -1) AS opposed_count,
       consistent_count / labeled_count AS consistency
FROM (
    SELECT parent_asin, list_position(['negative', 'neutral', 'positive'], label) - 2 AS said,
           sign(stars - 3) AS rated
    FROM kept_reviews JOIN majority_labels USING (review_seq)
    WHERE parent_asin IS NOT NULL AND stars IS NOT NULL
)
GROUP BY parent_asin
