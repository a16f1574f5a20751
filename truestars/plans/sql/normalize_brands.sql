-- uses: typed_listings
SELECT meta_seq, parent_asin, coalesce(brand, store_name) AS product_store, brand IS NOT NULL AS aliased
FROM typed_listings LEFT JOIN brand_aliases ON alias_name = store_name
