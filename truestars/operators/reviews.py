"""Normalize, cast and deduplicate raw reviews to produce the input for all scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from truestars.columns import PRODUCT, REVIEW_RENAMES, REVIEW_SEQ, USER, require_columns
from truestars.functions.text import digest
from truestars.operators.columnwise import (
    coerce_numbers,
    convert_timestamps,
    fill_missing,
    strip_texts,
)
from truestars.operators.dedup import keep_first

# Reviews with the same user and text are duplicates, even across different products.
DEDUP_KEY = (USER, "review_text")
TEXT_DIGEST = "text_digest"

CLEAN_REVIEW_COLUMNS = (
    PRODUCT,
    USER,
    "user_rating",
    "review_text",
    "images_link",
    "date_reviewed",
    "verified_purchases",
    "helpful_votes",
)


def normalize_review_schema(reviews: DataFrame) -> DataFrame:
    """Rename raw review columns to their normalized names; other columns pass through."""
    return reviews.withColumnsRenamed(REVIEW_RENAMES)


def cast_reviews(reviews: DataFrame, time_unit: str = "ms") -> DataFrame:
    """Normalize column names, fill missing text and images, and cast ratings and timestamps.

    Non-finite ratings become null, and no rows are dropped. This is idempotent, so jobs accept
    both raw and typed rows.
    """
    filled_df = fill_missing(
        normalize_review_schema(reviews), {"review_text": "", "images_link": []}
    )
    return convert_timestamps(
        coerce_numbers(filled_df, ["user_rating"]), ["date_reviewed"], time_unit
    )


def with_dedup_key(
    df: DataFrame, key: Sequence[str] = DEDUP_KEY
) -> tuple[DataFrame, list[str]]:
    """Return the typed reviews and their dedup key columns, using a digest in place of the text."""
    require_columns(df, [REVIEW_SEQ, *key], "reviews")
    non_text_cols = [name for name in key if name != "review_text"]
    if "review_text" not in key:
        return df, non_text_cols
    return df.withColumn(TEXT_DIGEST, digest("review_text")), [
        TEXT_DIGEST,
        *non_text_cols,
    ]


def deduplicate_reviews(
    reviews: DataFrame, columns: Sequence[str], key: Sequence[str] = DEDUP_KEY
) -> DataFrame:
    """Return `review_seq` and the typed `columns` of the first review for each value of `key`.

    Text is compared in full without trimming, and null is treated as empty. Columns are pruned
    before the shuffle, so the text is only shuffled if it is requested in `columns`.
    """
    typed_df = cast_reviews(reviews)
    required_cols = [
        name for name in (REVIEW_SEQ, *key, *columns) if name != TEXT_DIGEST
    ]
    require_columns(typed_df, required_cols, "reviews")
    keyed_df, key_cols = with_dedup_key(typed_df, key)
    projected_df = keyed_df.select(*dict.fromkeys([REVIEW_SEQ, *key_cols, *columns]))
    return keep_first(projected_df, REVIEW_SEQ, key_cols).select(REVIEW_SEQ, *columns)


def clean_reviews(reviews: DataFrame, key: Sequence[str] = DEDUP_KEY) -> DataFrame:
    """Return deduplicated reviews with all normalized columns and trimmed text."""
    return strip_texts(
        deduplicate_reviews(reviews, CLEAN_REVIEW_COLUMNS, key), ["review_text"]
    )
