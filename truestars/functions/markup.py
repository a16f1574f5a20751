"""Convert HTML to plain text using built-in Spark expressions.

Every regex scans its input in a single pass. Unclosed markup matches to the end of the string,
so a malicious review cannot force a rescan at each bracket (ReDoS).
"""

import json
from functools import cache
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    from_json,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    unhex,
    when,
)

from truestars.functions.text import WHITE_SPACE_CLASS, strip

# Subpatterns that follow '<'. A shared literal prefix lets the regex skip plain text quickly.
_COMMENT = r"!--.*?(?:-->|\z)"
_SCRIPT_OR_STYLE = r"(script|style)(?=[\s/>]).*?(?:</\1(?:[\s/][^>]*+)?>|\z)"
_TAG = r"[a-z/!?][^>]*+>"
_UNCLOSED_TAG = r"(?=[a-z/!?][^>]*+\z)(?<=(<))(.*)"
_CDATA = r"!\[CDATA\[(.*?)(?:\]\]>|\z)"

# Lenient patterns for arbitrary markup: quoted attribute values may contain '>', and a truncated
# tag ends where the next one starts.
_ATTRIBUTES = r"""(?:=\s*+"[^"<]*+"|=\s*+'[^'<]*+'|[^<>])*+"""
_LOOSE_TAG = (
    rf"[a-z/!?]{_ATTRIBUTES}>|/?[a-z][a-z0-9]*+(?:\s++[\w-]++\s*+=[^<>]*+|\s*+\z)"
)

# Elements that browsers render on a separate line or in a separate cell.
_BLOCK_ELEMENTS = (
    "article|aside|blockquote|br|dd|div|dl|dt|footer|h[1-6]|header|hr|li|ol|p|pre|section"
    "|table|td|th|tr|ul"
)

_NUMBER = r"#[0-9]++|#[xX][0-9a-fA-F]++"
_ENTITY_SUFFIX = rf"\A(?:{_NUMBER}|[a-zA-Z][a-zA-Z0-9]*+);"
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


@cache
def _build_named_entities_json() -> str:
    """Serialize HTML named entities as JSON, common ones first as Spark map lookups are linear."""
    common_names = sorted(name2codepoint, key=name2codepoint.get)
    names = [f"{name};" for name in common_names] + [
        name for name in html5 if name.endswith(";")
    ]
    return json.dumps({name[:-1]: html5[name] for name in names}, separators=(",", ":"))


def _decode_numeric_entity(entity: Column) -> Column:
    """Decode a numeric HTML entity such as `#65` or `#x41`."""
    is_hex = entity.startswith("#x") | entity.startswith("#X")
    digits = regexp_extract(entity, "#[xX]?0*(.*)", 1)
    decimal = when(is_hex, conv(digits, 16, 10)).otherwise(digits)
    codepoint = when(length(digits).between(1, 7), decimal.cast("int"))
    # HTML interprets code points 128-159 as Windows-1252.
    cp1252_chars = "".join(
        bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160)
    )
    return (
        when(codepoint.between(1, 127), char(codepoint))
        .when(
            codepoint.between(128, 159),
            substring(lit(cp1252_chars), codepoint - 127, 1),
        )
        .when(
            codepoint.between(160, 0xD7FF) | codepoint.between(0xE000, 0x10FFFF),
            decode(
                unhex(concat(lit("0000FEFF"), lpad(F.hex(codepoint), 8, "0"))), "UTF-32"
            ),
        )
        .otherwise(_REPLACEMENT_CHARACTER)
    )


def decode_references(text: Column) -> Column:
    """Decode named and numeric entities once, preserving unknown names. NULL becomes empty."""
    named_entities = from_json(lit(_build_named_entities_json()), "map<string,string>")

    def decode_segment(segment: Column, position: Column) -> Column:
        name = substring_index(segment, ";", 1)
        character = when(name.startswith("#"), _decode_numeric_entity(name)).otherwise(
            named_entities[name]
        )
        decoded = concat(character, substr(segment, length(name) + 2))
        resolved = when(position == 0, segment).when(
            segment.rlike(_ENTITY_SUFFIX), decoded
        )
        return coalesce(resolved, concat(lit("&"), segment))

    return concat_ws("", transform(split(text, "&"), decode_segment))


def remove_markup(text: Column) -> Column:
    """Remove comments, scripts, styles and tags without inserting separators.

    Unclosed tags and non-tags such as `<3` are preserved as text.
    """
    pattern = f"<(?is:{_COMMENT}|{_SCRIPT_OR_STYLE}|{_TAG}|{_UNCLOSED_TAG})"
    return when(text.contains("<"), regexp_replace(text, pattern, "$2$3")).otherwise(
        text
    )


def normalize_text(text: Column | str) -> Column:
    """Remove HTML, decode entities, lowercase and trim. NULL becomes an empty string."""
    return strip(lower(decode_references(remove_markup(coalesce(text, lit(""))))))


def recover_text(markup: Column) -> Column:
    """Extract text from possibly malformed HTML, preserving case and collapsing whitespace.

    Unlike `normalize_text`, this separates words at line breaks and list items, keeps CDATA
    content, drops truncated tags, and decodes the entities that browsers accept without a
    semicolon (`&copy 2020`, but not `R&D`).
    """
    legacy_entities = "|".join(name for name in html5 if not name.endswith(";"))
    text = coalesce(markup, lit(""))
    text = regexp_replace(text, f"<(?is:{_COMMENT}|{_SCRIPT_OR_STYLE}|{_CDATA})", "$2")
    text = regexp_replace(text, rf"</?(?i:{_BLOCK_ELEMENTS})(?=[\s/>])", " $0")
    text = regexp_replace(text, f"<(?i:{_LOOSE_TAG})", "")
    text = regexp_replace(
        text, rf"&(?:{_NUMBER}|(?:{legacy_entities})(?![\w=]))(?!;)", "$0;"
    )
    return trim(regexp_replace(decode_references(text), f"[{WHITE_SPACE_CLASS}]+", " "))
