-- Every leaf under the fields that the loaders do not know. A repeated name keeps its last value.
WITH RECURSIVE lines AS (
    SELECT 'review_lines' AS source_table, line_seq, raw_line,
           ['parent_asin', 'user_id', 'rating', 'title', 'text', 'images', 'timestamp',
            'verified_purchase', 'helpful_vote'] AS known
    FROM review_lines
    UNION ALL
    SELECT 'meta_lines', line_seq, raw_line,
           ['parent_asin', 'main_category', 'title', 'features', 'description', 'images', 'store',
            'price', 'rating_number']
    FROM meta_lines
), objects AS (
    SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS j
    FROM lines WHERE json_type(j) = 'OBJECT'
), nodes AS (
    SELECT source_table, line_seq, known,
           CASE WHEN json_type(j, 'parent_asin') = 'VARCHAR' THEN j ->> 'parent_asin' END AS parent_asin,
           '' AS attribute_path, j AS node
    FROM objects
    UNION ALL
    SELECT source_table, line_seq, []::VARCHAR[], parent_asin,
           attribute_path || '/' || replace(replace(child.key, '~', '~0'), '/', '~1'), child.value
    FROM nodes, json_each(node) child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY') AND NOT list_contains(known, child.key)
    QUALIFY row_number() OVER (
        PARTITION BY source_table, line_seq, attribute_path, child.key ORDER BY child.id DESC) = 1
), leaves AS (
    SELECT *, CASE coalesce(json_type(node), 'NULL')
                  WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                  WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind
    FROM nodes
    WHERE attribute_path <> '' AND (kind NOT IN ('array', 'object') OR node::VARCHAR IN ('[]', '{}'))
)
SELECT source_table, line_seq, parent_asin, attribute_path, kind AS json_type,
       CASE WHEN kind IN ('string', 'boolean') THEN node ->> '$' END AS text_value,
       CASE WHEN kind = 'number' AND isfinite(try_cast(node AS DOUBLE))
            THEN try_cast(node AS DOUBLE) END AS number_value
FROM leaves
