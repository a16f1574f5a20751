-- Every listing with a stripped title, a title-cased store and a numeric price.
SELECT *,
       regexp_replace(title, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS stripped_title,
       coalesce(array_to_string(list_transform(
           regexp_extract_all(stripped_store, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
           lambda run: upper(run[1]) || lower(run[2:])), ''), '') AS store_name,
       CASE WHEN regexp_full_match(price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(try_cast(price AS DOUBLE)) THEN try_cast(price AS DOUBLE) END AS amount
FROM (
    SELECT *, coalesce(
        regexp_replace(store, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
        'Unknown Brand') AS stripped_store
    FROM product_meta
)
