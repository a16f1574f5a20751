-- uses: typed_reviews, aggregate_meta
WITH review_pages AS (
    SELECT parent_asin, page_no, list(user_id ORDER BY review_seq) AS users,
           list(stars ORDER BY review_seq) AS ratings,
           list(regexp_replace(coalesce(text, ''), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
                ORDER BY review_seq) AS texts,
           list(coalesce(images, []) ORDER BY review_seq) AS links,
           list(written_at ORDER BY review_seq) AS times,
           list(verified_purchase ORDER BY review_seq) AS flags, any_value(all_votes) AS votes
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY parent_asin ORDER BY review_seq) + 499) // 500 AS page_no,
               coalesce(sum(helpful_vote) OVER (PARTITION BY parent_asin), 0)::BIGINT AS all_votes
        FROM typed_reviews WHERE parent_asin IS NOT NULL
    )
    GROUP BY parent_asin, page_no
), listing_pages AS (
    SELECT *, unnest(generate_series(1, (len(product_images) + 499) // 500)) AS page_no FROM aggregate_meta
)
SELECT parent_asin, page_no, coalesce(users, []) AS user_id, coalesce(ratings, []) AS user_rating,
       coalesce(texts, []) AS review_text, coalesce(links, []) AS images_link,
       coalesce(times, []) AS date_reviewed, coalesce(flags, []) AS verified_purchases,
       if(page_no = 1, votes, NULL) AS helpful_votes,
       if(page_no = 1, m.product_title, NULL) AS product_title,
       coalesce(m.product_features[page_no * 500 - 499 : page_no * 500], []) AS product_features,
       coalesce(m.product_images[page_no * 500 - 499 : page_no * 500], []) AS product_images,
       if(page_no = 1, m.product_store, NULL) AS product_store,
       if(page_no = 1, m.product_price, NULL) AS product_price,
       if(page_no = 1, m.total_ratings, NULL) AS total_ratings
FROM review_pages FULL JOIN listing_pages m USING (parent_asin, page_no)
