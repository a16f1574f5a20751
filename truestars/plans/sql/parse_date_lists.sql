SELECT bundle_id, parsed_dates, list_min(parsed_dates) AS first_date
FROM (
    SELECT bundle_id, list_transform(coalesce(date_reviewed, []), lambda d: CASE
        WHEN regexp_full_match(d, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
         AND left(d, 4) BETWEEN '1970' AND '2099' THEN try_cast(d AS TIMESTAMP) END) AS parsed_dates
    FROM review_bundles
)
