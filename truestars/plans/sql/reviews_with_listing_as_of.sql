-- uses: typed_reviews, listing_versions
SELECT review_seq, r.parent_asin, written_at AS date_reviewed,
       CASE WHEN written_at IS NULL THEN 'undated' WHEN is_deleted IS NULL THEN 'unlisted'
            WHEN is_deleted THEN 'deleted' ELSE 'listed' END AS listing_state,
       update_id, valid_from, valid_to,
       CASE WHEN NOT is_deleted THEN product_store END AS product_store,
       CASE WHEN NOT is_deleted THEN coalesce(amount, 0) END AS product_price,
       CASE WHEN NOT is_deleted THEN amount IS NULL END AS price_unavailable
FROM typed_reviews r
LEFT JOIN listing_versions v ON v.parent_asin = r.parent_asin
    AND written_at >= coalesce(valid_from, '-infinity') AND written_at < coalesce(valid_to, 'infinity')
