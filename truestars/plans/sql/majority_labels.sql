SELECT review_seq, any_value(label) AS label
FROM (
    SELECT review_seq, lower(trim(l.label, ' ')) AS label
    FROM (SELECT DISTINCT * FROM sentiment_labels) l
    WHERE lower(trim(l.label, ' ')) IN ('positive', 'neutral', 'negative')
    GROUP BY 1, 2
    QUALIFY count(*) = max(count(*)) OVER (PARTITION BY review_seq)
)
GROUP BY review_seq HAVING count(*) = 1
