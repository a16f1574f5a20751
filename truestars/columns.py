"""Column names shared across pipeline stages, and validation of required columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

PRODUCT = "parent_asin"
USER = "user_id"
BRAND = "product_store"
CATEGORY = "main_category"

# Category of the source dump files. It may not match the category of any listing.
DUMP_CATEGORY = "category"

# Source row sequence numbers. Spark tables are unordered, so "first" means the lowest number.
REVIEW_SEQ = "review_seq"
META_SEQ = "meta_seq"

# Tombstone flag: true if a change record deletes its key instead of upserting it.
DELETED = "is_deleted"

# Raw field name -> normalized column name.
REVIEW_RENAMES = {
    "rating": "user_rating",
    "text": "review_text",
    "images": "images_link",
    "timestamp": "date_reviewed",
    "verified_purchase": "verified_purchases",
    "helpful_vote": "helpful_votes",
}
META_RENAMES = {
    "title": "product_title",
    "features": "product_features",
    "images": "product_images",
    "store": "product_store",
    "price": "product_price",
    "rating_number": "total_ratings",
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, table: str, missing: Iterable[str]):
        self.missing = list(missing)
        super().__init__(f"{table} lacks required columns: {', '.join(self.missing)}")


def restore_raw_column_names(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Reverse `renames` so that a loaded dump can be used as a raw table."""
    return df.withColumnsRenamed(
        {normalized: raw for raw, normalized in renames.items()}
    )


def require_columns(df: DataFrame, required_columns: Iterable[str], table: str) -> None:
    """Raise a single `MissingColumnsError` listing any required columns missing from `df`."""
    missing = [
        name for name in dict.fromkeys(required_columns) if name not in df.columns
    ]
    if missing:
        raise MissingColumnsError(table, missing)
