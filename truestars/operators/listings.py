"""Clean and deduplicate crawled product listings into one row per product."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType

from truestars.columns import META_RENAMES, META_SEQ, PRODUCT, require_columns
from truestars.functions import lists
from truestars.functions.markup import recover_text
from truestars.functions.numbers import sum_or_zero, to_number
from truestars.functions.text import truncate_text, strip
from truestars.operators.brands import DEFAULT_ALIASES
from truestars.operators.columnwise import coerce_numbers, fill_missing, map_columns
from truestars.operators.dedup import keep_first
from truestars.operators.refinement import refine

UNKNOWN_TITLE = "Unknown Product"
MAX_TITLE_LENGTH = 50

LISTING_COLUMNS = tuple(META_RENAMES.values())


def normalize_meta_schema(meta: DataFrame) -> DataFrame:
    """Rename raw listing columns to their normalized names; other columns pass through."""
    return meta.withColumnsRenamed(META_RENAMES)


def ensure_meta_schema(meta: DataFrame) -> DataFrame:
    """Normalize column names and add an all-null product key column if it is missing."""
    meta = normalize_meta_schema(meta)
    return (
        meta
        if PRODUCT in meta.columns
        else meta.withColumn(PRODUCT, lit(None).cast("string"))
    )


def listing_metrics(meta: DataFrame) -> DataFrame:
    """Coerce each listing's price and rating count to numeric types, and add `image_count`."""

    def to_long(value: Column, dtype: DataType) -> Column:
        is_integral = isinstance(dtype, IntegralType)
        return (value if is_integral else to_number(value, dtype)).try_cast("long")

    meta = coerce_numbers(normalize_meta_schema(meta), ["product_price"])
    meta = map_columns(meta, ["total_ratings"], to_long)
    if "product_images" in meta.columns:
        meta = meta.withColumn("image_count", lists.length("product_images"))
    return meta


def listed_product_keys(meta: DataFrame) -> DataFrame:
    """Return the distinct non-null product keys that have a listing."""
    require_columns(meta, [PRODUCT], "product metadata")
    return meta.select(PRODUCT).dropna().distinct()


def get_first_listings(
    meta: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the raw values of `columns` (normalized names) from each product's first listing."""
    meta = normalize_meta_schema(meta)
    keys = [*by, PRODUCT]
    require_columns(meta, [META_SEQ, *keys, *columns], "product metadata")
    valid_listings = meta.select(META_SEQ, *keys, *columns).filter(
        col(PRODUCT).isNotNull()
    )
    return keep_first(valid_listings, META_SEQ, keys).drop(META_SEQ)


def clean_meta(
    meta: DataFrame,
    columns: Sequence[str] = LISTING_COLUMNS,
    aliases: Mapping[str, str] = DEFAULT_ALIASES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Clean `columns` of each product's first listing; `by` separates independent datasets."""
    return clean_listings(get_first_listings(meta, columns, by), aliases)


def clean_listings(
    meta: DataFrame, aliases: Mapping[str, str] = DEFAULT_ALIASES
) -> DataFrame:
    """Clean each listing independently, skipping columns that are absent.

    Strips and truncates the title, normalizes the store to a brand, and fills null arrays and
    rating counts. A non-numeric price becomes 0 and is flagged with `price_unavailable`.
    """
    typed = listing_metrics(meta).drop("image_count")
    defaults = {
        "product_title": UNKNOWN_TITLE,
        "product_features": [],
        "product_images": [],
        "total_ratings": 0,
    }
    with_clean_titles = map_columns(
        fill_missing(typed, defaults),
        ["product_title"],
        lambda title, _: truncate_text(strip(title), MAX_TITLE_LENGTH),
    )
    return refine(with_clean_titles, aliases=aliases)


def aggregate_meta(meta: DataFrame) -> DataFrame:
    """Consolidate all listings of a product instead of keeping only the first.

    Title, store and price each take the first non-null value. Features and images hold one array
    per listing, in order, so row size grows with the number of listings per product.
    """
    listings = fill_listing_defaults(meta).filter(col(PRODUCT).isNotNull())
    consolidated = listings.groupBy(PRODUCT).agg(
        *listing_summary_aggregates(), *listing_list_aggregates()
    )
    return consolidated.select(PRODUCT, *LISTING_COLUMNS)


def fill_listing_defaults(meta: DataFrame) -> DataFrame:
    """Coerce price and rating count to numbers, and fill null feature and image arrays with []."""
    return fill_missing(
        listing_metrics(meta), {"product_features": [], "product_images": []}
    )


def listing_summary_aggregates() -> list[Column]:
    """Return aggregates for the first non-null title, store and price, and summed rating counts."""
    first_non_null_exprs = [
        min_by(name, when(col(name).isNotNull(), col(META_SEQ))).alias(name)
        for name in ("product_title", "product_store", "product_price")
    ]
    return [*first_non_null_exprs, sum_or_zero("total_ratings").alias("total_ratings")]


def listing_list_aggregates() -> list[Column]:
    """Return aggregates that collect features and images in order, one array per listing."""
    array_cols = ("product_features", "product_images")
    sorted_listings = sort_array(collect_list(struct(META_SEQ, *array_cols)))
    return [sorted_listings[name].alias(name) for name in array_cols]


def extract_description_text(meta: DataFrame) -> DataFrame:
    """Extract each listing's description as plain-text paragraphs and as a newline-joined string.

    Paragraphs are parsed separately so that an unclosed tag cannot affect the next one.
    """
    parsed = transform(lists.or_empty("description"), recover_text)
    paragraphs = meta.select(META_SEQ, PRODUCT, parsed.alias("description"))
    non_empty_paragraphs = array_remove("description", "")
    return paragraphs.withColumn(
        "description_text", array_join(non_empty_paragraphs, "\n")
    )
