-- uses: plain_texts
SELECT review_seq, coalesce(headline.plain, '') AS review_title, coalesce(body.plain, '') AS review_text
FROM reviews
LEFT JOIN plain_texts headline ON headline.raw = title
LEFT JOIN plain_texts body ON body.raw = text
