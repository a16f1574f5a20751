-- uses: product_scores, clean_meta
SELECT s.*, coalesce(main_category, 'Unknown') AS main_category, product_store, product_title
FROM product_scores s JOIN clean_meta m ON m.parent_asin = s.parent_asin
