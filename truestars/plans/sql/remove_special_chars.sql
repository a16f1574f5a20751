SELECT review_seq,
       regexp_replace(coalesce(text, ''), '[^a-zA-Z0-9\pZ\t-\r\x1c-\x1f\x85]', '', 'g') AS plain_text
FROM reviews
