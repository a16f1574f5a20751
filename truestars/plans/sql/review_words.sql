-- uses: kept_reviews, plain_texts
SELECT k.*, regexp_extract_all(coalesce(plain, ''), '[\pL\pN]+') AS words
FROM kept_reviews k LEFT JOIN plain_texts ON raw = text
