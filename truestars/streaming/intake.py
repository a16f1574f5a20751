"""Load, deduplicate and score reviews continuously."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from truestars.columns import DUMP_CATEGORY, PRODUCT, REVIEW_SEQ, USER, require_columns
from truestars.jobs.incremental import ScoreStore, read_scores
from truestars.operators.dedup import keep_first
from truestars.operators.reviews import DEDUP_KEY, cast_reviews
from truestars.rules import DEFAULT_RULES, ScoringRules
from truestars.sources.dumps import (
    REVIEW_DUMP,
    DumpSchema,
    select_valid_rows,
    parse_lines,
    require_new_positions,
    select_malformed_lines,
)
from truestars.sources.tables import cached, read_back
from truestars.sources.upserts import BucketedTable
from truestars.streaming.job import StreamJob, append_batch, read_result


def load_reviews(
    lines: DataFrame, folder: str, schema: DumpSchema = REVIEW_DUMP
) -> StreamJob:
    """Append parsed rows to `<folder>/table` and malformed lines to `<folder>/quarantine`.

    `lines` must have `raw_line` and `category`, the partition column. Other columns pass through.
    """
    parsed = parse_lines(lines, schema)
    path = f"{folder}/table"
    partition_by = [DUMP_CATEGORY]
    meta_cols = lines.drop("raw_line").columns

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            append_batch(select_valid_rows(batch), path, batch_id, partition_by)
            append_batch(
                select_malformed_lines(batch, meta_cols),
                f"{folder}/quarantine",
                batch_id,
            )

    return StreamJob(
        parsed,
        folder,
        write_batch,
        lambda *_: read_back(select_valid_rows(parsed), path, partition_by),
    )


def read_loaded_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Read all rows that a `load_reviews` job has written to `folder`. Requires at least one."""
    # Partition type inference would otherwise read a category such as "01" as a number.
    unpartitioned = spark.read.option("recursiveFileLookup", "true").parquet(
        f"{folder}/table"
    )
    template_df = unpartitioned.withColumn(DUMP_CATEGORY, lit(None).cast("string"))
    return read_back(template_df, f"{folder}/table", [DUMP_CATEGORY])


def dedup_reviews(reviews: DataFrame, folder: str) -> StreamJob:
    """Maintain the first review per user and text in `<folder>/table`, with its `copies` count.

    Duplicates must be detected indefinitely, so the table itself serves as the deduplication state.
    Keeping every text in Spark's state store as well would needlessly double the storage. Rows
    loaded from dumps are rejected if they reuse the positions of stored reviews.
    """
    typed = cast_reviews(reviews)
    require_columns(typed, [REVIEW_SEQ, *DEDUP_KEY], "reviews")
    copies = lit(1).cast("long").alias("copies")
    rows = typed.select(REVIEW_SEQ, PRODUCT, USER, "review_text", copies)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table = BucketedTable(f"{folder}/table", batch, DEDUP_KEY)
        if "line_no" in reviews.columns:
            require_new_positions(table.read(), batch, DEDUP_KEY)

        def merge_batch(existing: DataFrame) -> DataFrame:
            return _deduplicate_with_counts(existing.unionByName(batch))

        table.revise(
            str(batch_id), batch.select(*DEDUP_KEY), merge_batch, mostly_new=True
        )

    return StreamJob(rows, folder, write_batch, read_deduplicated_reviews)


def read_deduplicated_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deduplicated reviews that a `dedup_reviews` job has written to `folder`."""
    return read_result(spark, folder)


def product_scores(
    reviews: DataFrame,
    catalog: DataFrame,
    as_of: datetime,
    folder: str,
    rules: ScoringRules = DEFAULT_RULES,
) -> StreamJob:
    """After each batch, publish the scores over all reviews seen so far to `<folder>/scores`."""
    score_store = ScoreStore(folder, catalog, as_of, rules)

    def publish_scores(batch: DataFrame, batch_id: int) -> None:
        score_store.apply(f"batch-{batch_id}", batch)

    return StreamJob(reviews, folder, publish_scores, read_scores)


def _deduplicate_with_counts(reviews: DataFrame) -> DataFrame:
    return keep_first(reviews, REVIEW_SEQ, DEDUP_KEY, copies=F.sum("copies"))
