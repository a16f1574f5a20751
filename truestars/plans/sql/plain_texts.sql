-- Each distinct headline, body and feature bullet with its plain form.
-- Of the named character references, only the common ones are spelled out here.
WITH raw_texts AS (
    SELECT text AS raw FROM reviews UNION SELECT title FROM reviews
    UNION SELECT unnest(features) FROM product_meta
), pieces AS (
    SELECT raw, regexp_extract_all(
        regexp_replace(
            raw, '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[a-z/!?][^>]*>', '', 'g'),
        '&#?\w+;|[^&]+|&') AS parts
    FROM raw_texts WHERE raw IS NOT NULL
), decoded AS (
    SELECT raw, lower(coalesce(array_to_string(list_transform(parts, lambda part: CASE
        WHEN regexp_full_match(part, '&#\d{1,6};') THEN chr(try_cast(part[3:-2] AS INT))
        WHEN regexp_full_match(part, '(?i)&#x[0-9a-f]{1,5};') THEN chr(try_cast('0x' || part[4:-2] AS INT))
        ELSE coalesce(MAP {
            '&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': '''', '&nbsp;': chr(160),
            '&copy;': '©', '&reg;': '®', '&trade;': '™', '&ndash;': '–', '&mdash;': '—',
            '&Egrave;': 'È', '&egrave;': 'è', '&Eacute;': 'É', '&eacute;': 'é'}[part], part)
        END), ''), '')) AS lowered
    FROM pieces
)
SELECT raw, regexp_replace(lowered, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS plain
FROM decoded
