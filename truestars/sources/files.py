"""Path utilities backed by the same Hadoop file system that Spark uses."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def mean_file_size(spark: SparkSession, folder: str) -> float:
    """Return the mean size in bytes of the files under `folder`, including subfolders."""
    file_system, hadoop_path = resolve_path(spark, folder)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getLength() / max(summary.getFileCount(), 1)


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Return the number of row groups in a Parquet file, which limits its read parallelism."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    file_system, hadoop_path = resolve_path(spark, path)
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, file_system.getConf()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, so that it can be read as an empty table."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return path


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a step has completed."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)
