"""Row-level joins between reviews and product metadata."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from truestars.columns import META_SEQ, PRODUCT, REVIEW_SEQ, require_columns
from truestars.operators.columnwise import align_lists
from truestars.operators.skew import salted_join, find_hot_keys


def merge_reviews_meta(
    reviews: DataFrame, meta: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each review to every listing of the same product; null keys never match.

    `how` is `left`, `inner`, `right` or `outer`. Non-key columns present in both tables get the
    suffix `_x` for the review and `_y` for the listing.
    """
    if how not in ("left", "inner", "right", "outer"):
        raise ValueError(f"unknown kind of join: {how!r}")
    require_columns(reviews, [PRODUCT], "reviews")
    require_columns(meta, [PRODUCT], "product metadata")
    conflicting_cols = [
        name for name in reviews.columns if name in meta.columns and name != PRODUCT
    ]
    reviews = reviews.withColumnsRenamed(
        {name: f"{name}_x" for name in conflicting_cols}
    )
    meta = meta.withColumnsRenamed({name: f"{name}_y" for name in conflicting_cols})

    join_type = "left" if how in ("left", "outer") else "inner"
    merged = _many_to_many_join(reviews, meta.dropna(subset=PRODUCT), join_type)
    if how in ("right", "outer"):
        unreviewed = salted_join(
            meta, reviews.select(PRODUCT).distinct(), [PRODUCT], "left_anti"
        )
        merged = merged.unionByName(unreviewed, allowMissingColumns=True)
    return merged


def merge_and_align(
    reviews: DataFrame,
    meta: DataFrame,
    list_columns: Sequence[str],
    target_length: int,
    pad_value: object = "",
    how: str = "left",
) -> DataFrame:
    """Join reviews to metadata and pad or truncate `list_columns` to `target_length`.

    For unmatched reviews, the metadata arrays contain only padding.
    """
    return align_lists(
        merge_reviews_meta(reviews, meta, how), list_columns, target_length, pad_value
    )


def _many_to_many_join(reviews: DataFrame, meta: DataFrame, how: str) -> DataFrame:
    """Run an inner or left join that handles product key skew on either side."""

    def join_with_salt(
        df: DataFrame, lookup: DataFrame, join_type: str, seq_col: str
    ) -> DataFrame:
        salt_cols = [seq_col] if seq_col in df.columns else None
        return salted_join(df, lookup, [PRODUCT], join_type, spread_by=salt_cols)

    hot_keys = find_hot_keys(meta, [PRODUCT])
    if not hot_keys:
        return join_with_salt(reviews, meta, how, REVIEW_SEQ)

    # For products that are hot in the metadata, salt the listings side instead.
    # All their reviews have a match, so an inner join drops none of them.
    is_hot = xxhash64(PRODUCT).isin(*hot_keys)
    hot_listings = meta.filter(is_hot)
    hot_joined = join_with_salt(hot_listings, reviews.filter(is_hot), "inner", META_SEQ)
    # Safe to broadcast: `find_hot_keys` returns at most 1,000 products.
    hot_products = broadcast(hot_listings.select(PRODUCT).distinct())
    other_reviews = reviews.join(hot_products, PRODUCT, "left_anti")
    return join_with_salt(
        other_reviews, meta.filter(~is_hot), how, REVIEW_SEQ
    ).unionByName(hot_joined)
