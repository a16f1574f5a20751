"""Normalize seller-entered store names to canonical brand names."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    flatten,
    length,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    sequence,
    substr,
    transform,
    xxhash64,
)

from truestars.columns import BRAND, META_SEQ
from truestars.functions.text import strip, title_case
from truestars.operators.skew import salted_join
from truestars.sources.workspace import materialize

UNKNOWN_BRAND = "Unknown Brand"

# Alias -> canonical brand. Aliases must be title-cased to match normalized store names.
DEFAULT_ALIASES = {"Loreal Paris": "L'Oreal"}


def normalize_store_name(store: Column | str) -> Column:
    """The store name, stripped and title-cased; NULL becomes `Unknown Brand`."""
    return title_case(strip(coalesce(store, lit(UNKNOWN_BRAND))))


def normalize_brands(
    listings: DataFrame, aliases: Mapping[str, str] = DEFAULT_ALIASES
) -> DataFrame:
    """Normalize `product_store`, then map exact alias matches to brands (non-recursively)."""
    normalized = listings.withColumn(BRAND, normalize_store_name(BRAND))
    return normalized.replace(dict(aliases), subset=[BRAND]) if aliases else normalized


def normalize_brands_with_table(listings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Normalize brands like `normalize_brands`, using an alias lookup table of any size.

    `aliases` maps each unique `alias_name` to a `brand`. Adds an `aliased` flag for matched rows.
    """
    normalized = listings.withColumn(BRAND, normalize_store_name(BRAND))
    lookup = aliases.select(
        col("alias_name").alias(BRAND), col("brand").alias("_brand")
    )
    joined = salted_join(normalized, lookup, [BRAND], "left", spread_by=[META_SEQ])
    resolved = joined.withColumn(BRAND, coalesce("_brand", BRAND))
    return resolved.select(
        *listings.columns, col("_brand").isNotNull().alias("aliased")
    )


def find_alias_candidates(products: DataFrame, min_length: int = 5) -> DataFrame:
    """Find brand pairs whose lowercase alphanumeric names are within an edit distance of 1.

    Such names share a single-wildcard pattern, so the patterns serve as blocking keys to avoid
    an all-pairs comparison. The number of spellings per pattern is bounded by the alphabet
    size. In each pair, `brand` is the name with more products.
    """
    normalized_name = regexp_replace(lower("name"), r"[^\p{L}\p{N}]+", "")
    counts = products.groupBy(col(BRAND).alias("name")).agg(
        count("*").alias("products")
    )
    brands = (
        materialize(counts.withColumn("folded", normalized_name))
        .filter((col("name") != UNKNOWN_BRAND) & (length("folded") >= min_length))
        .withColumn("form", xxhash64("folded"))
    )

    def hash_patterns_at(pos: Column) -> Column:
        """Hash the two patterns with a wildcard inserted or substituted at offset `pos`."""
        prefix = substr("folded", lit(1), pos)
        return array(
            *[xxhash64(pos, prefix, substr("folded", pos + i)) for i in (1, 2)]
        )

    patterns = flatten(transform(sequence(lit(0), length("folded")), hash_patterns_at))
    exploded = brands.select(explode(patterns).alias("pattern"), "form")
    pairs = exploded.toDF("pattern", "form_a").join(
        exploded.toDF("pattern", "form_b"), "pattern"
    )
    pairs = pairs.drop("pattern").distinct()
    for side in "ab":
        pairs = pairs.join(
            brands.alias(side), col(f"form_{side}") == col(f"{side}.form")
        )

    count_diff = col("a.products") - col("b.products")
    a_is_canonical = (count_diff > 0) | (
        (count_diff == 0) & (col("a.name") < col("b.name"))
    )
    # `levenshtein` returns -1 above the threshold, which can only happen on a hash collision.
    distance = levenshtein("a.folded", "b.folded", threshold=1)
    return pairs.filter(a_is_canonical & (distance >= 0)).select(
        col("a.name").alias("brand"),
        col("b.name").alias("alias_name"),
        distance.cast("long").alias("edit_distance"),
        col("a.products").alias("brand_products"),
        col("b.products").alias("alias_products"),
    )
