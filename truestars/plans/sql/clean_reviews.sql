-- uses: kept_reviews
SELECT review_seq, parent_asin, user_id, stars AS user_rating,
       regexp_replace(coalesce(text, ''), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
           AS review_text,
       coalesce(images, []) AS images_link, written_at AS date_reviewed,
       verified_purchase AS verified_purchases, helpful_vote AS helpful_votes
FROM kept_reviews
