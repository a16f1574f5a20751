-- Every state of every listing with its period, its brand and its price if that is a number.
WITH changes AS (
    SELECT parent_asin, update_id, make_timestamp(epoch_us(changed_at)) AS valid_from, is_deleted,
           store, price
    FROM meta_updates
    QUALIFY row_number() OVER (PARTITION BY parent_asin, changed_at ORDER BY update_id DESC) = 1
    UNION ALL
    SELECT parent_asin, NULL, NULL, false, store, price FROM product_meta
    QUALIFY row_number() OVER (PARTITION BY parent_asin ORDER BY meta_seq) = 1
), named AS (
    SELECT *, coalesce(array_to_string(list_transform(regexp_extract_all(
        regexp_replace(coalesce(store, 'Unknown Brand'),
                       '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
        '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
        lambda run: upper(run[1]) || lower(run[2:])), ''), '') AS store_name
    FROM changes WHERE parent_asin IS NOT NULL
)
SELECT parent_asin, update_id, valid_from, is_deleted,
       lead(valid_from) OVER (PARTITION BY parent_asin ORDER BY valid_from NULLS FIRST) AS valid_to,
       if(store_name = 'Loreal Paris', 'L''Oreal', store_name) AS product_store,
       CASE WHEN regexp_full_match(price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(try_cast(price AS DOUBLE)) THEN try_cast(price AS DOUBLE) END AS amount
FROM named
