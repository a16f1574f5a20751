SELECT bundle_id, parent_asin,
       list_resize(coalesce(user_id, []), 5, '') AS user_id,
       list_resize(coalesce(review_text, []), 5, '') AS review_text,
       list_resize(coalesce(date_reviewed, []), 5, '') AS date_reviewed
FROM review_bundles
