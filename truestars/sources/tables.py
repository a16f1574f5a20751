"""Read and write Parquet tables: named query inputs and intermediate results between stages."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import TimestampNTZType

from truestars.functions.times import to_timestamp
from truestars.sources import files

# Spark writes this marker last. Some clusters disable it, so `write_table` enables it explicitly.
SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def read_table(
    spark: SparkSession, folder: str, name: str, spread: bool = False
) -> DataFrame:
    """Read `<folder>/<name>.parquet`, a file or a folder, treating naive timestamps as UTC.

    A single file with few row groups leaves most cores idle. Jobs with expensive per-row work pass
    `spread` to repartition it; a folder of files is never repartitioned.
    """
    path = f"{folder}/{name}.parquet"
    table = spark.read.parquet(path)
    for field in table.schema:
        if isinstance(field.dataType, TimestampNTZType):
            table = table.withColumn(
                field.name, to_timestamp(col(field.name), field.dataType)
            )
    if spread and files.is_file(spark, path):
        parallelism = spark.sparkContext.defaultParallelism
        if 2 * files.count_row_groups(spark, path) <= parallelism:
            return table.repartition(parallelism)
    return table


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` and return a DataFrame that reads from it."""
    df.write.option(_SUCCESS_MARKER_SETTING, "true").parquet(path, mode="overwrite")
    return read_back(df, path)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
    writer = df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    )
    writer.parquet(path, mode="overwrite")


def replace_partitions(
    df: DataFrame, path: str, column: str, values: Iterable[str]
) -> DataFrame:
    """Overwrite the partitions for the given `values` of `column` and return the full table.

    An existing partition is truncated if it is listed in `values` and `df` has no rows for it.
    """
    folders = list_partition_folders(df.sparkSession, path, column)
    values_to_replace = folders.keys() & set(values)
    if values_to_replace:
        incoming_values = df.select(col(column).cast("string")).filter(
            col(column).isin(*values_to_replace)
        )
        for value in values_to_replace - {
            row[0] for row in incoming_values.distinct().collect()
        }:
            write_table(df.drop(column).limit(0), folders[value])
    write_partitions(df, path, [column])
    return read_back(df, path, [column])


def list_partition_folders(
    spark: SparkSession, path: str, column: str
) -> dict[str, str]:
    """Map each partition value to its `<column>=<value>` folder directly under `path`."""
    folders = files.matching(spark, f"{path}/{column}=*")
    return {unquote(folder.rpartition(f"/{column}=")[2]): folder for folder in folders}


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a `write_table` to `path` completed, based on its success marker."""
    return files.is_file(spark, f"{path}/{SUCCESS_MARKER}")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for reuse across multiple writes, and unpersist it on exit.

    Lineage is preserved, so Spark can recompute partitions if an executor is lost.
    """
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def read_back(
    source_df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read the table at `path` using the schema of `source_df`, the DataFrame written there."""
    table = source_df.sparkSession.read.schema(source_df.schema).parquet(path)
    if partition_by:
        # Partition paths encode empty strings and NULL identically; these values are never null.
        table = table.fillna("", list(partition_by))
    return table.select(source_df.columns)
