"""Plain-text expressions: stripping, casing, shortening and splitting into words."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    initcap,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    substr,
    substring,
    transform,
    unhex,
    upper,
    when,
)

# Unicode white space and the separators U+001C-U+001F. U+3000 is the last of them.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# The same set for use inside a character class. Listing its members would match far more slowly.
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"

NON_ALNUM_OR_SPACE_PATTERN = rf"[^\p{{Alnum}}{WHITE_SPACE_CLASS}]+"
_WORD = r"[\p{L}\p{N}]+"
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
CASED_RUNS = f"[{_CASED}]+|[^{_CASED}]+"


def strip(text: Column | str) -> Column:
    """Remove all kinds of white space from both ends; `trim` alone removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def truncate_text(text: Column, max_length: int, ellipsis: str = "...") -> Column:
    """Cut a text that has over `max_length` code points to that length, ellipsis included."""
    cut = concat(substring(text, 1, max_length - len(ellipsis)), lit(ellipsis))
    return when(length(text) > max_length, cut).otherwise(text)


def title_case(text: Column) -> Column:
    """Capitalize every run of cased letters: `o'neil 3m` becomes `O'Neil 3M`.

    `initcap` alone starts a new word only after a space.
    """

    def capitalized(run: Column) -> Column:
        # `initcap` is slow, and needed only for letters such as ß whose title case is special.
        simple = concat(upper(substring(run, 1, 1)), substr(lower(run), lit(2)))
        return when(F.ascii(run) < 128, simple).otherwise(initcap(run))

    runs = regexp_extract_all(text, lit(CASED_RUNS), 0)
    return array_join(transform(runs, capitalized), "")


def remove_special_chars(text: Column | str) -> Column:
    """Keep only ASCII letters, ASCII digits and white space; NULL becomes the empty string."""
    return regexp_replace(coalesce(text, lit("")), NON_ALNUM_OR_SPACE_PATTERN, "")


def words(text: Column | str) -> Column:
    """The maximal runs of Unicode letters and numbers, in order."""
    return regexp_extract_all(text, lit(_WORD), 0)


def digest(text: Column | str) -> Column:
    """The SHA-256 of a whole text: 32 bytes that stand in for it in shuffles and in tables."""
    return unhex(sha2(text, 256))
