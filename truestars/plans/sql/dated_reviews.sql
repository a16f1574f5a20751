-- uses: kept_reviews
SELECT * FROM kept_reviews WHERE parent_asin IS NOT NULL AND written_at IS NOT NULL
