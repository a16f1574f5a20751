WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY source_table, category) AS object_lines
    FROM (
        SELECT 'review_lines' AS source_table, category, raw_line FROM review_lines
        UNION ALL
        SELECT 'meta_lines', category, raw_line FROM meta_lines
    )
    WHERE CASE WHEN json_valid(raw_line) THEN json_type(raw_line) = 'OBJECT' END
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(raw_line))) AS field_name FROM objects
), kinds AS (
    SELECT *, lower(json_type(raw_line, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))) AS kind
    FROM fields
)
SELECT source_table, category, field_name,
       CASE WHEN kind = 'varchar' THEN 'string'
            WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE kind END AS json_type,
       count(*) AS line_count, count(*) / max(object_lines) AS line_share
FROM kinds GROUP BY ALL
