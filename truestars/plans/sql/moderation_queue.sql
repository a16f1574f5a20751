-- uses: daily_review_bursts, reviewer_rings, review_content_quality, lexicon_sentiment_check
WITH signs AS (
    SELECT k.review_seq, k.parent_asin, k.user_id, b.review_day IS NOT NULL AS in_burst,
           r.ring_id IS NOT NULL AS by_ring, q.is_duplicate,
           s.is_consistent IS FALSE AS is_inconsistent,
           k.verified_purchase IS NOT TRUE AS is_unverified, v.is_abusive
    FROM kept_reviews k
    JOIN review_content_quality q ON q.review_seq = k.review_seq
    JOIN lexicon_sentiment_check s ON s.review_seq = k.review_seq
    LEFT JOIN daily_review_bursts b ON b.parent_asin = k.parent_asin AND b.review_day = k.written_at::DATE
    LEFT JOIN reviewer_rings r ON r.user_id = k.user_id
    LEFT JOIN moderation_verdicts v ON v.review_seq = k.review_seq
), rated AS (
    SELECT *, count(is_abusive) OVER alike AS decided_count, avg(is_abusive::INT) OVER alike AS abuse_rate,
           is_abusive IS NULL
           AND (in_burst OR by_ring OR is_duplicate OR is_inconsistent OR is_unverified) AS waits
    FROM signs WINDOW alike AS (PARTITION BY in_burst, by_ring, is_duplicate, is_inconsistent, is_unverified)
)
SELECT * EXCLUDE (waits), CASE WHEN waits THEN row_number() OVER (
           PARTITION BY waits ORDER BY abuse_rate DESC NULLS LAST, review_seq) END AS queue_rank
FROM rated
