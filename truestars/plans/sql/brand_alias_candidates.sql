-- uses: clean_meta
WITH names AS (
    SELECT product_store AS name, count(*) AS products,
           regexp_replace(lower(product_store), '[^\pL\pN]', '', 'g') AS folded
    FROM clean_meta WHERE product_store <> 'Unknown Brand' GROUP BY product_store
), ends AS (
    -- One edit cannot change both ends of a name of five letters.
    SELECT *, unnest([left(folded, 2) || '-', '-' || right(folded, 2)]) AS one_end
    FROM names WHERE length(folded) >= 5
), compared AS (
    SELECT DISTINCT a.name AS brand, b.name AS alias_name, a.folded AS x, b.folded AS y,
           a.products AS brand_products, b.products AS alias_products
    FROM ends a JOIN ends b USING (one_end)
    WHERE (a.products > b.products OR (a.products = b.products AND a.name < b.name))
      AND abs(length(a.folded) - length(b.folded)) <= 1
)
SELECT brand, alias_name, (x <> y)::BIGINT AS edit_distance, brand_products, alias_products
FROM compared
WHERE list_bool_or(list_transform(range(length(x) + 1), lambda i: left(x, i) = left(y, i) AND (
    substr(x, i + 2) IN (substr(y, i + 1), substr(y, i + 2)) OR substr(x, i + 1) = substr(y, i + 2))))
