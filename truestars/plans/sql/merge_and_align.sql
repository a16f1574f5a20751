SELECT review_seq, parent_asin, m.title AS product_title,
       list_resize(coalesce(r.images, []), 3, '') AS images_link,
       list_resize(coalesce(m.features, []), 3, '') AS product_features,
       list_resize(coalesce(m.images, []), 3, '') AS product_images
FROM reviews r LEFT JOIN (
    SELECT * FROM product_meta QUALIFY meta_seq = min(meta_seq) OVER (PARTITION BY parent_asin)
) m USING (parent_asin)
