"""Ingest raw data, quarantining invalid records instead of failing the job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, when

from truestars.columns import PRODUCT, require_columns
from truestars.insights.audit import count_rule_violations, with_rule_violations
from truestars.jobs.reports import write_report
from truestars.operators.attributes import flatten_json
from truestars.session import run_concurrently
from truestars.sources.dumps import META_DUMP, REVIEW_DUMP, Dump, DumpSchema, Paths
from truestars.sources.tables import read_back, write_table
from truestars.sources.workspace import temporary_stages


def load_dump(
    spark: SparkSession,
    paths: Paths,
    schema: DumpSchema,
    output: str,
    previous_paths: Sequence[str] = (),
) -> DataFrame:
    """Write and return `<output>/table`; malformed lines go to `<output>/quarantine`.

    Sequence numbers continue from the previously loaded tables at `previous_paths`, so
    deduplication keeps the earlier row, as it would in a single full load.
    """
    seq_numbers = spark.read.schema(f"{schema.order_column} long").parquet(
        *previous_paths
    )
    last_seq = (
        seq_numbers.agg(F.max(schema.order_column)).first()[0]
        if previous_paths
        else None
    )
    return load_lines(
        spark, paths, schema, f"{output}/table", f"{output}/quarantine", last_seq or 0
    )


def ingest_dumps(
    spark: SparkSession,
    review_paths: Paths,
    meta_paths: Paths,
    output: str,
    image_objects: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Write the named queries' input tables to `output`, and return the reviews and listings.

    The tables are `reviews.parquet` and `product_meta.parquet`, in input order and with every
    field. Malformed lines go to `quarantine/reviews` and `quarantine/product_meta`. With
    `image_objects`, image entries of any type are preserved instead of only URLs.
    """

    def load_table(paths: Paths, schema: DumpSchema, name: str) -> DataFrame:
        table_path = f"{output}/{name}.parquet"
        quarantine_path = f"{output}/quarantine/{name}"
        return load_lines(
            spark,
            paths,
            complete_schema(schema, image_objects),
            table_path,
            quarantine_path,
        )

    return run_concurrently(
        spark,
        lambda: load_table(review_paths, REVIEW_DUMP, "reviews"),
        lambda: load_table(meta_paths, META_DUMP, "product_meta"),
    )


def complete_schema(schema: DumpSchema, image_objects: bool) -> DumpSchema:
    """Extend `schema` to preserve every field and, with `image_objects`, every image entry."""
    return (
        schema.with_opaque_images(flagged=True) if image_objects else schema
    ).with_every_field()


def validate_reviews(reviews: DataFrame, meta: DataFrame, output: str) -> DataFrame:
    """Write raw reviews to `<output>/reviews`, partitioned by `outcome`; return quarantined rows.

    The outcome is `passed` or `quarantine`. Quarantined rows list their `broken_rules`, and
    violation counts are written to `<output>/rule_counts`.
    """
    outcome = when(array_size("broken_rules") == 0, "passed").otherwise("quarantine")
    validated = with_rule_violations(reviews, meta).withColumn("outcome", outcome)
    validated.write.partitionBy("outcome").option(
        "partitionOverwriteMode", "static"
    ).parquet(f"{output}/reviews", mode="overwrite")
    stored = read_back(validated, f"{output}/reviews")
    quarantined = stored.filter(col("outcome") == "quarantine").drop("outcome")
    write_report(count_rule_violations(quarantined), f"{output}/rule_counts")
    return quarantined


def write_attributes(
    df: DataFrame, lineage_cols: Sequence[str], output: str
) -> DataFrame:
    """Flatten `extra_json` to one row per leaf, then write and return `<output>/attributes`.

    Each row includes the product and the `lineage_cols` that identify its source row.
    """
    require_columns(df, [*lineage_cols, PRODUCT, "extra_json"], "the loaded table")
    with temporary_stages(df.sparkSession):
        attributes = flatten_json(
            df.select(*lineage_cols, PRODUCT, "extra_json"), "extra_json"
        )
        return write_table(attributes, f"{output}/attributes")


def load_lines(
    spark: SparkSession,
    paths: Paths,
    schema: DumpSchema,
    table_path: str,
    quarantine_path: str,
    last_seq: int = 0,
) -> DataFrame:
    """Write and return a dump's rows, numbered after `last_seq`, and quarantine malformed lines."""
    with temporary_stages(spark):
        dump = Dump(spark, paths, schema)
        # Write the table last so that a complete table always has its quarantine output.
        valid_rows, _ = run_concurrently(
            spark,
            lambda: dump.rows(last_seq),
            lambda: write_table(dump.unreadable_lines(), quarantine_path),
        )
        return write_table(valid_rows, table_path)
