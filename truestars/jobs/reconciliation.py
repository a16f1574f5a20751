"""Reconcile two loads of a table using only their stored data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from truestars.operators.reconcile import compare_tables
from truestars.sources.tables import write_table
from truestars.sources.workspace import temporary_stages


def diff_loads(
    spark: SparkSession,
    old_path: str,
    new_path: str,
    key_columns: Sequence[str],
    fields: Sequence[str] | None,
    output: str,
) -> DataFrame:
    """Write and return `<output>/changes`, which describes each added, removed or changed key.

    Excess rows from either load are written to `<output>/excess_rows` with their counts. If
    `fields` is None, all non-key columns common to both loads are compared.
    """
    old_df = spark.read.parquet(old_path)
    new_df = spark.read.parquet(new_path)
    if fields is None:
        fields = [
            name for name in old_df.drop(*key_columns).columns if name in new_df.columns
        ]
    with temporary_stages(spark):
        diff = compare_tables(old_df, new_df, key_columns, fields)
        # Write `changes` last, so that whenever it is complete, `excess_rows` is too.
        write_table(diff.excess_rows(), f"{output}/excess_rows")
        return write_table(diff.by_key(), f"{output}/changes")
