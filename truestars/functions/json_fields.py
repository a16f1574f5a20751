"""Strict JSON Lines parsing with per-field type conversion.

Spark's permissive JSON reader can hide corrupt data: it ignores trailing content after the first
value and coerces any value to text for a string column. This module reads declared fields as
variants and casts them individually, so a type mismatch nulls only the affected field.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    left,
    lit,
    map_entries,
    octet_length,
    regexp_replace,
    schema_of_variant,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from truestars.functions.numbers import finite_or_null, parse_decimal
from truestars.functions.times import from_epoch, parse_timestamp

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'


def _parse_with_envelope(line: Column, fields: Iterable[str]) -> Column:
    """Parse `{"items": [<line>, <sentinel>]}` to expose lines that are not a single JSON value."""
    fields_ddl = ", ".join(
        [*(f"`{name}`: variant" for name in fields), "_line_bytes: variant"]
    )
    envelope = concat(
        lit('{"items":['), line, lit(',{"_line_bytes":'), octet_length(line), lit("}]}")
    )
    return from_json(
        envelope,
        f"items array<struct<{fields_ddl}>>, damaged string",
        _STRICT_JSON_OPTIONS,
    )


def parse_object(line: Column, fields: Iterable[str] = ()) -> Column:
    """Parse `fields` into a struct of variants, or NULL if the line is not a single JSON object.

    Keys are case-sensitive, and duplicate keys keep their last value. A missing field is NULL,
    while an explicit JSON null is a variant.
    """

    def extract_valid_object(parsed: Column) -> Column:
        items = parsed["items"]
        sentinel_matches = get(items, 1)["_line_bytes"].try_cast("int") == octet_length(
            line
        )
        # A variant cannot hold an object with duplicate keys, although that is valid JSON.
        well_formed = (
            parsed["damaged"].isNull()
            | _parse_with_envelope(line, ())["damaged"].isNull()
        )
        return when(
            (array_size(items) == 2) & sentinel_matches & well_formed, get(items, 0)
        )

    # Bind the result to a lambda variable to avoid reparsing the line on every reference.
    return transform(array(_parse_with_envelope(line, fields)), extract_valid_object)[0]


def get_field_types(json_object: Column) -> Column:
    """Return the `field_name` and `json_type` of each top-level field of a valid JSON object."""
    # Prefix every string with 's' to distinguish "5" from 5 once both are parsed as strings.
    tagged_json = regexp_replace(json_object, _STRING_LITERAL, '"s$1"')
    entries = map_entries(from_json(tagged_json, "map<string,string>"))

    def describe_field(entry: Column, position: Column) -> Column:
        first_char = left(entry["value"], lit(1))
        json_type = (
            when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        name = substr(entry["key"], lit(2))
        return struct(
            name.alias("field_name"),
            position.alias("position"),
            json_type.alias("json_type"),
        )

    return _deduplicate_fields(transform(entries, describe_field))


def extract_extra_fields(json_object: Column, known_fields: Iterable[str]) -> Column:
    """Extract the top-level fields of a valid JSON object that are not in `known_fields`.

    Returns a struct of their sorted `names` and a `json` object string containing them.
    """
    # Encode strings as "|text" and numbers as "digits|" to keep precision and tell "5" from 5.
    tagged_json = regexp_replace(
        json_object, rf"{_STRING_LITERAL}|(-?\d[\d.eE+-]*+)", '"$2|$1"'
    )
    entries = map_entries(from_json(tagged_json, "map<string,string>"))
    extra_entries = F.filter(
        entries, lambda entry: ~entry["key"].isin([f"|{name}" for name in known_fields])
    )

    def quote_json(text: Column) -> Column:
        return regexp_replace(to_json(array(text)), r"\A\[|\]\z", "")

    def serialize_entry(entry: Column, position: Column) -> Column:
        value = coalesce(entry["value"], lit("null"))
        value = when(value.rlike(r"\A[{\[tfn]"), value).otherwise(quote_json(value))
        member = concat(quote_json(entry["key"]), lit(":"), value).alias("member")
        name = substr(entry["key"], lit(2)).alias("field_name")
        return struct(name, position.alias("position"), member)

    def build_result(fields: Column) -> Column:
        tagged_object = concat(lit("{"), array_join(fields["member"], ","), lit("}"))
        untagged_object = regexp_replace(
            tagged_object, r'(")\|((?:[^"\\]++|\\.)*+")|"([^|"]++)\|"', "$1$2$3"
        )
        return struct(
            fields["field_name"].alias("names"), untagged_object.alias("json")
        )

    return transform(
        array(_deduplicate_fields(transform(extra_entries, serialize_entry))),
        build_result,
    )[0]


def _deduplicate_fields(fields: Column) -> Column:
    """Sort `(field_name, position, ...)` structs and keep the last occurrence of each name."""

    def keep_last_per_name(sorted_fields: Column) -> Column:
        return F.filter(
            sorted_fields,
            lambda field, i: ~field["field_name"].eqNullSafe(
                get(sorted_fields, i + 1)["field_name"]
            ),
        )

    return transform(array(sort_array(fields)), keep_last_per_name)[0]


def _cast_if_type(value: Column, type_name: str) -> Column:
    return when(schema_of_variant(value) == type_name, value.try_cast(type_name))


def as_string(value: Column) -> Column:
    """Extract a JSON string, or return NULL for other types."""
    return _cast_if_type(value, "STRING")


def as_boolean(value: Column) -> Column:
    """Extract a JSON boolean, or return NULL for other types."""
    return _cast_if_type(value, "BOOLEAN")


def as_integer(value: Column) -> Column:
    """Extract a JSON integer that fits in 64 bits, or return NULL."""
    return _cast_if_type(value, "BIGINT")


def as_count(value: Column) -> Column:
    """Cast a JSON integer or a string of ASCII digits to long."""
    return _integer_or_text(value, r"\A[0-9]+\z")


def as_signed_count(value: Column) -> Column:
    """Cast a JSON integer or a string of ASCII digits with an optional minus sign to long."""
    return _integer_or_text(value, r"\A-?[0-9]+\z")


def _integer_or_text(value: Column, pattern: str) -> Column:
    text = as_string(value)
    return coalesce(as_integer(value), when(text.rlike(pattern), text.try_cast("long")))


def as_number(value: Column) -> Column:
    """Cast a JSON number or numeric string to a finite double."""
    type_name = schema_of_variant(value)
    return when(type_name == "STRING", parse_decimal(value.try_cast("string"))).when(
        type_name != "BOOLEAN", finite_or_null(value.try_cast("double"))
    )


def as_timestamp(value: Column) -> Column:
    """Parse integer epoch milliseconds or a UTC date string with an optional time."""
    return coalesce(from_epoch(as_integer(value)), parse_timestamp(as_string(value)))


def as_string_list(value: Column) -> Column:
    """Extract a JSON array containing only strings and nulls, or return NULL."""
    is_string_array = schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return when(is_string_array, as_opaque_list(value))


def as_opaque_list(value: Column) -> Column:
    """Cast any JSON array to a string array, serializing non-string elements as JSON."""
    return value.try_cast("array<string>")


def object_flags(value: Column) -> Column:
    """Return a boolean array indicating which elements of a JSON array are objects."""
    elements = value.try_cast("array<variant>")
    type_prefixes = transform(
        elements, lambda element: left(schema_of_variant(element), lit(6))
    )
    return transform(type_prefixes, lambda prefix: prefix.eqNullSafe("OBJECT"))
