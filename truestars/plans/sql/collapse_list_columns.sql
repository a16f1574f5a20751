-- uses: typed_reviews
SELECT 'review_bundles' AS source_table, bundle_id AS row_id,
       coalesce(len(list_filter(verified_purchases, lambda v: v)), 0) AS verified_count,
       coalesce(list_sum(helpful_votes), 0)::DOUBLE AS vote_total,
       coalesce(user_rating::DOUBLE[], [NULL]) AS ratings
FROM review_bundles
UNION ALL
SELECT 'reviews', review_seq, if(verified_purchase, 1, 0), coalesce(helpful_vote, 0), [stars]
FROM typed_reviews
