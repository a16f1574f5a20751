-- uses: clean_products
SELECT parent_asin, skipped // 500 + 1 AS page_no, * EXCLUDE (parent_asin, skipped) REPLACE (
    user_id[skipped + 1:skipped + 500] AS user_id,
    user_rating[skipped + 1:skipped + 500] AS user_rating,
    review_text[skipped + 1:skipped + 500] AS review_text,
    images_link[skipped + 1:skipped + 500] AS images_link,
    date_reviewed[skipped + 1:skipped + 500] AS date_reviewed,
    verified_purchases[skipped + 1:skipped + 500] AS verified_purchases)
FROM (SELECT *, unnest(range(0, len(user_id), 500)) AS skipped FROM clean_products)
