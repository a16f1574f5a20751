"""Maintain the product table from a change feed of listing inserts, updates and deletes.

Conflicts are resolved by the latest `changed_at`, then the highest `update_id`. Any update takes
precedence over a product's initial listing. Updates with a null product key are ignored.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from truestars.columns import DELETED, META_SEQ, PRODUCT
from truestars.operators.dedup import keep_first
from truestars.sources import files
from truestars.sources.upserts import BucketedTable, read_upserted
from truestars.sources.workspace import temporary_stages

_LINEAGE_COLUMNS = ("update_id", "changed_at")


def get_latest_listings(meta: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the `ProductTable` contents after applying the full feed, without persisting them."""
    return _get_active_records(
        _get_latest_records(
            _build_initial_snapshot(meta).unionByName(feed.dropna(subset=PRODUCT))
        )
    )


class ProductTable:
    """The latest raw listing per product, initialized from its first listing in `meta`.

    Deletes are retained as `is_deleted` tombstones, so a late-arriving older update cannot restore
    a product. Merges are idempotent and independent of arrival order, so any batch can be replayed
    after an interruption.
    """

    def __init__(self, path: str, meta: DataFrame):
        self._spark, self._path = meta.sparkSession, path
        snapshot = _build_initial_snapshot(meta)
        self._table = BucketedTable(path, snapshot, [PRODUCT])
        if not files.is_file(self._spark, f"{path}/_STARTED"):
            self.merge(snapshot)
            files.touch(self._spark, f"{path}/_STARTED")

    def merge(self, updates: DataFrame) -> None:
        """Upsert one batch of the change feed."""
        with temporary_stages(self._spark):
            latest_updates = _get_latest_records(updates.dropna(subset=PRODUCT))
            self._table.upsert(
                uuid.uuid4().hex, latest_updates, [PRODUCT], _get_latest_records
            )

    def merge_feed(self, feed: DataFrame, batches: int) -> None:
        """Merge the full feed in order, in up to `batches` equal-width `update_id` ranges."""
        min_id, max_id = feed.agg(F.min("update_id"), F.max("update_id")).first()
        if min_id is None:
            return
        width = (max_id - min_id) // batches + 1
        for start in range(min_id, max_id + 1, width):
            self.merge(
                feed.filter(
                    col("update_id").between(start, min(start + width - 1, max_id))
                )
            )

    def read(self) -> DataFrame:
        """Return the current products, excluding deleted ones."""
        return read_products(self._spark, self._path)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Read a `ProductTable`; `update_id` and `changed_at` are null for products never updated."""
    return _get_active_records(read_upserted(spark, path))


def _build_initial_snapshot(meta: DataFrame) -> DataFrame:
    first_listings = keep_first(meta.dropna(subset=PRODUCT), META_SEQ, [PRODUCT]).drop(
        META_SEQ
    )
    defaults = {
        "update_id": lit(None).cast("long"),
        "changed_at": lit(None).cast("timestamp"),
        DELETED: lit(False),
    }
    return first_listings.withColumns(defaults)


def _get_latest_records(rows: DataFrame) -> DataFrame:
    # Initial snapshot rows have null ordering columns, so they sort before every update.
    latest = max_by(
        struct(*rows.drop(PRODUCT).columns), struct("changed_at", "update_id")
    )
    return (
        rows.groupBy(PRODUCT).agg(latest.alias("_newest")).select(PRODUCT, "_newest.*")
    )


def _get_active_records(latest: DataFrame) -> DataFrame:
    return latest.filter(~col(DELETED)).select(
        *latest.drop(*_LINEAGE_COLUMNS, DELETED).columns, *_LINEAGE_COLUMNS
    )
