"""Nest each product's reviews into parallel arrays, in a single row or in bounded-size pages.

With one row per product, all of a product's reviews must fit within Spark's 2 GB row size limit.
Pagination avoids that limit, and is the format the batch job writes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, floor, lit, sort_array, struct

from truestars.columns import META_SEQ, PRODUCT, REVIEW_SEQ, USER
from truestars.functions.numbers import sum_or_zero
from truestars.operators.columnwise import fill_missing, strip_texts
from truestars.operators.listings import (
    LISTING_COLUMNS,
    fill_listing_defaults,
    listing_list_aggregates,
    listing_summary_aggregates,
)
from truestars.operators.ordered import with_preceding_aggregates
from truestars.operators.reviews import cast_reviews
from truestars.sources.workspace import stage

PAGE = "page_no"
REVIEW_LIST_COLUMNS = (
    USER,
    "user_rating",
    "review_text",
    "images_link",
    "date_reviewed",
    "verified_purchases",
)


def nest_reviews(
    reviews: DataFrame, columns: Sequence[str] = REVIEW_LIST_COLUMNS
) -> DataFrame:
    """Collect `columns` into parallel arrays, grouped by product and, if present, `page_no`.

    Unlike a per-column `collect_list`, the arrays are ordered by `review_seq` and preserve
    nulls. Review text is stripped and `helpful_votes` is summed.
    """
    keys = [name for name in (PRODUCT, PAGE) if name in reviews.columns]
    cleaned = strip_texts(cast_reviews(reviews), ["review_text"]).filter(
        col(PRODUCT).isNotNull()
    )
    sorted_reviews = sort_array(
        collect_list(struct(*dict.fromkeys([REVIEW_SEQ, *columns])))
    )
    return (
        cleaned.groupBy(*keys)
        .agg(
            sorted_reviews.alias("_reviews"),
            sum_or_zero("helpful_votes").alias("helpful_votes"),
        )
        .select(
            *keys,
            *[col("_reviews")[name].alias(name) for name in columns],
            "helpful_votes",
        )
    )


def nest_selected_reviews(
    reviews: DataFrame,
    selected: DataFrame,
    page_size: int | None,
    columns: Sequence[str] = REVIEW_LIST_COLUMNS,
) -> DataFrame:
    """Nest the reviews listed in `selected` (by `review_seq` and product), `page_size` per row.

    Page numbers are computed from `selected` alone, so review text is only joined in afterwards.
    """
    review_keys = selected.select(REVIEW_SEQ, PRODUCT).filter(col(PRODUCT).isNotNull())
    if page_size is not None:
        review_keys = _with_page_numbers(review_keys, REVIEW_SEQ, page_size)
    return nest_reviews(reviews.drop(PRODUCT).join(review_keys, REVIEW_SEQ), columns)


def roll_up_reviews(reviews: DataFrame, page_size: int) -> DataFrame:
    """Paginate all reviews with a non-null product key. Page 1 holds the product's total votes."""
    pages = nest_selected_reviews(reviews, reviews, page_size).drop("helpful_votes")
    total_votes = sum_or_zero("helpful_votes").alias("helpful_votes")
    return _join_to_first_page(
        pages, cast_reviews(reviews).groupBy(PRODUCT).agg(total_votes)
    )


def roll_up_listings(meta: DataFrame, page_size: int) -> DataFrame:
    """Aggregate listings like `aggregate_meta`, with paginated arrays and scalars on page 1."""
    listing_keys = meta.select(META_SEQ, PRODUCT).filter(col(PRODUCT).isNotNull())
    listings = fill_listing_defaults(meta)
    paginated = listings.drop(PRODUCT).join(
        _with_page_numbers(listing_keys, META_SEQ, page_size), META_SEQ
    )
    pages = paginated.groupBy(PRODUCT, PAGE).agg(*listing_list_aggregates())
    return _join_to_first_page(
        pages, listings.groupBy(PRODUCT).agg(*listing_summary_aggregates())
    )


def merge_roll_ups(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Full outer join the roll-ups on product and page, using empty arrays for a missing side."""
    merged = reviews.join(listings, [PRODUCT, PAGE], "full")
    defaults = dict.fromkeys(
        [*REVIEW_LIST_COLUMNS, "product_features", "product_images"], []
    )
    return fill_missing(merged, defaults).select(*reviews.columns, *LISTING_COLUMNS)


def _with_page_numbers(df: DataFrame, order_col: str, page_size: int) -> DataFrame:
    if page_size < 1:
        raise ValueError(f"page_size must be positive, not {page_size}")
    numbered = with_preceding_aggregates(
        df, [PRODUCT], [order_col], {"earlier": lit(1)}
    )
    return numbered.select(
        order_col, PRODUCT, (floor(col("earlier") / page_size) + 1).alias(PAGE)
    )


def _join_to_first_page(pages: DataFrame, products: DataFrame) -> DataFrame:
    # Without staging, Spark would optimize the constant page number out of the join key and send
    # all pages of a product to a single task.
    first_pages = stage(products.withColumn(PAGE, lit(1).cast("long")))
    return pages.join(first_pages, [PRODUCT, PAGE], "left")
