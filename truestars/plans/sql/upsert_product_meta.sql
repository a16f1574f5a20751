SELECT parent_asin, main_category, title, features, description, images, store, price, rating_number,
       update_id
FROM (SELECT *, false AS is_deleted FROM product_meta UNION ALL BY NAME SELECT * FROM meta_updates)
WHERE parent_asin IS NOT NULL
QUALIFY NOT is_deleted AND 1 = row_number() OVER (
    PARTITION BY parent_asin ORDER BY changed_at DESC NULLS LAST, update_id DESC, meta_seq)
