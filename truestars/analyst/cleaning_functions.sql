CREATE OR REPLACE TEMPORARY FUNCTION finite_or_null(number DOUBLE) RETURNS DOUBLE
COMMENT 'The number, or NULL if it is NaN or infinite.'
RETURN if(abs(number) < double('Infinity'), number, NULL);

CREATE OR REPLACE TEMPORARY FUNCTION clean_text(text STRING) RETURNS STRING
COMMENT 'The text without any kind of white space at its ends. NULL becomes empty.'
RETURN btrim(coalesce(text, ''), $white_space);

CREATE OR REPLACE TEMPORARY FUNCTION remove_special_chars(text STRING) RETURNS STRING
COMMENT 'Only the ASCII letters, ASCII digits and white space of a text. NULL becomes empty.'
RETURN regexp_replace(coalesce(text, ''), $not_plain, '');

CREATE OR REPLACE TEMPORARY FUNCTION clean_title(
    title STRING, max_length INT DEFAULT $max_title_length
) RETURNS STRING
COMMENT 'A stripped title that ends in an ellipsis if it was too long. NULL becomes a placeholder.'
RETURN CASE
    WHEN title IS NULL THEN $unknown_title
    WHEN length(clean_text(title)) > max_length THEN left(clean_text(title), max_length - 3) || '...'
    ELSE clean_text(title)
END;

CREATE OR REPLACE TEMPORARY FUNCTION title_case(text STRING) RETURNS STRING
COMMENT 'The text with every run of cased letters capitalized.'
RETURN array_join(transform(regexp_extract_all(text, $cased_runs, 0), run -> initcap(run)), '');

CREATE OR REPLACE TEMPORARY FUNCTION brand_alias(name STRING) RETURNS STRING
COMMENT 'The brand that a title-cased name stands for, or else the name itself.'
RETURN coalesce(try_element_at(map($aliases)::MAP<STRING, STRING>, name), name);

CREATE OR REPLACE TEMPORARY FUNCTION clean_brand(store STRING) RETURNS STRING
COMMENT 'The brand of a store name as a seller typed it. NULL becomes a placeholder.'
RETURN brand_alias(title_case(clean_text(coalesce(store, $unknown_brand))));

CREATE OR REPLACE TEMPORARY FUNCTION parse_decimal(text STRING) RETURNS DOUBLE
COMMENT 'A finite decimal number with optional sign, exponent and outer spaces, or else NULL.'
RETURN if(text RLIKE $decimal, finite_or_null(try_cast(text AS DOUBLE)), NULL);

CREATE OR REPLACE TEMPORARY FUNCTION clean_price(price STRING) RETURNS DOUBLE
COMMENT 'The price as a number, or 0 if it is none.'
RETURN coalesce(parse_decimal(price), 0);

CREATE OR REPLACE TEMPORARY FUNCTION price_unavailable(price STRING) RETURNS BOOLEAN
COMMENT 'Whether the price is missing or not a number. A real 0 is available.'
RETURN parse_decimal(price) IS NULL;
