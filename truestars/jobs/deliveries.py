"""Recurring job: ingest each delivery of raw dumps and incrementally update the stored scores.

Sequence numbers continue across deliveries. Deduplication therefore keeps the earliest review or
listing, and the result matches a single full load however the data is split into deliveries.
"""

from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from truestars.columns import BRAND, META_SEQ, PRODUCT
from truestars.jobs.incremental import ScoreStore, list_applied_deliveries, read_scores
from truestars.jobs.intake import complete_schema, load_lines
from truestars.operators.dedup import keep_first
from truestars.operators.listings import clean_listings
from truestars.rules import DEFAULT_RULES, ScoringRules
from truestars.session import run_concurrently
from truestars.sources import files
from truestars.sources.dumps import (
    META_DUMP,
    REVIEW_DUMP,
    DumpSchema,
    Paths,
    PositionConflictError,
    fingerprint_files,
)
from truestars.sources.tables import list_partition_folders
from truestars.sources.workspace import temporary_stages


class _LoadRecord(NamedTuple):
    """A loaded delivery and the highest sequence numbers in use after loading it."""

    number: int
    last_review: int
    last_listing: int
    name: str


def refresh_from_dumps(
    spark: SparkSession,
    review_paths: Paths,
    meta_paths: Paths,
    folder: str,
    as_of: datetime,
    name: str | None = None,
    rules: ScoringRules = DEFAULT_RULES,
    image_objects: bool = False,
) -> DataFrame:
    """Add one delivery of dumps to the store in `folder`, then publish and return the scores.

    The rows go to `reviews.parquet` and `product_meta.parquet`, which the named queries can read,
    and malformed lines to `quarantine`. Either list of paths may be empty, and reviews are scored
    once their listing has arrived. A delivery is identified by `name`, which defaults to a
    fingerprint of its files, and is skipped if already loaded. Deliveries that an interrupted run
    loaded but did not score are also applied.
    """
    name = (
        name
        or f"{fingerprint_files(spark, review_paths)} {fingerprint_files(spark, meta_paths)}"
    )
    loads = _read_load_records(spark, folder)
    if name not in [load.name for load in loads]:
        previous_load = loads[-1] if loads else _LoadRecord(-1, 0, 0, "")

        def load_partition(
            paths: Paths, schema: DumpSchema, table: str, last_seq: int
        ) -> int:
            full_schema = complete_schema(schema, image_objects)
            return _write_delivery_partition(
                spark, paths, full_schema, folder, table, len(loads), last_seq
            )

        last_review_seq, last_listing_seq = run_concurrently(
            spark,
            lambda: load_partition(
                review_paths, REVIEW_DUMP, "reviews", previous_load.last_review
            ),
            lambda: load_partition(
                meta_paths, META_DUMP, "product_meta", previous_load.last_listing
            ),
        )
        record_name = f"{len(loads):08d}_{last_review_seq}_{last_listing_seq}_{quote(name, safe='')}"
        files.touch(spark, f"{folder}/loads/{record_name}")
        loads = _read_load_records(spark, folder)

    applied = set(list_applied_deliveries(spark, folder))
    if pending := [load for load in loads if load.name not in applied]:
        with temporary_stages(spark):
            store = ScoreStore(
                folder, _catalog(spark, folder), as_of, rules, positions=True
            )
            for load in pending:
                path = f"{folder}/reviews.parquet/delivery={load.number}"
                store.apply(load.name, spark.read.parquet(path))
    return read_scores(spark, folder)


def _read_load_records(spark: SparkSession, folder: str) -> list[_LoadRecord]:
    paths = files.matching(spark, f"{folder}/loads/[0-9]*")
    records = (path.rpartition("/")[2].split("_", 3) for path in paths)
    return sorted(
        _LoadRecord(*map(int, numbers), unquote(name)) for *numbers, name in records
    )


def _write_delivery_partition(
    spark: SparkSession,
    paths: Paths,
    schema: DumpSchema,
    folder: str,
    table: str,
    delivery_number: int,
    last_seq: int,
) -> int:
    """Write a delivery's table partition, overwriting partial output from an interrupted load.

    Returns the highest sequence number now in use.
    """
    path = f"{folder}/{table}.parquet"
    seq_col = col(schema.order_column)
    other_partitions = list_partition_folders(spark, path, "delivery")
    other_partitions.pop(str(delivery_number), None)
    stored = spark.read.schema(f"{schema.order_column} long").parquet(
        *other_partitions.values(), *files.matching(spark, f"{path}/*.parquet")
    )
    if not stored.filter(seq_col > last_seq).isEmpty():
        raise PositionConflictError(
            f"{path} has rows beyond position {last_seq}, where its recorded deliveries end; "
            "the new rows would reuse their positions"
        )
    partition = f"delivery={delivery_number}"
    quarantine_path = f"{folder}/quarantine/{table}/{partition}"
    return (
        last_seq
        + load_lines(
            spark, paths, schema, f"{path}/{partition}", quarantine_path, last_seq
        ).count()
    )


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sequence number and brand of each product's first listing in recorded loads."""
    listings = spark.read.parquet(f"{folder}/product_meta.parquet")
    recorded = listings.filter(col("delivery") < len(_read_load_records(spark, folder)))
    valid_listings = recorded.select(PRODUCT, META_SEQ, BRAND).dropna(subset=PRODUCT)
    return clean_listings(keep_first(valid_listings, META_SEQ, [PRODUCT]))
