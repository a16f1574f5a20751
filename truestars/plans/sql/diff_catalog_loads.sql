-- uses: upsert_product_meta
WITH both_loads AS (
    SELECT * EXCLUDE (meta_seq), false AS is_new FROM product_meta
    UNION ALL BY NAME SELECT * EXCLUDE (update_id), true AS is_new FROM upsert_product_meta
), tallies AS (
    SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS olds, count(*) FILTER (is_new) AS news
    FROM both_loads GROUP BY ALL
), counted AS (
    SELECT parent_asin, sum(olds)::BIGINT AS old_rows, sum(news)::BIGINT AS new_rows,
           sum(least(olds, news))::BIGINT AS common_rows
    FROM tallies GROUP BY ALL HAVING bool_or(olds <> news)
), one_sided AS (
    SELECT parent_asin, field
    FROM (
        SELECT parent_asin, is_new,
               unnest(['main_category', 'title', 'features', 'description', 'images', 'store', 'price',
                       'rating_number']) AS field,
               unnest([main_category, title, to_json(features)::TEXT, to_json(description)::TEXT,
                       to_json(images)::TEXT, store, price, rating_number::TEXT]) AS shown
        FROM both_loads
    )
    GROUP BY parent_asin, field, shown HAVING count(DISTINCT is_new) = 1
)
SELECT c.parent_asin,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'lost' ELSE 'changed' END AS change_type,
       old_rows, new_rows, common_rows,
       coalesce(list_sort(list(DISTINCT field) FILTER (field IS NOT NULL AND old_rows * new_rows > 0)), [])
           AS changed_fields
FROM counted c LEFT JOIN one_sided f ON f.parent_asin IS NOT DISTINCT FROM c.parent_asin
GROUP BY c.parent_asin, old_rows, new_rows, common_rows
