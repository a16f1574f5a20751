"""Shared storage for checkpoints and intermediate tables.

Every executor can read this folder, so jobs can recover from executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from truestars.sources import files
from truestars.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temporary_tables: ContextVar[list[str]] = ContextVar("temporary_tables")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Where that is unset, the context's checkpoint folder is used. Only a local session may do
    without both: it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="truestars-"))
    return configured_dir or sc.getCheckpointDir()


def unique_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Truncate the lineage of `df` by writing it to a staging table in the shared folder.

    Prefer this to `materialize` for wide rows, which benefit from compression and column pruning,
    and for iterative self-joins: Spark knows a table's actual size, whereas a checkpoint
    inherits a size estimate that multiplies with every join.
    """
    path = unique_shared_path(df.sparkSession, "stage")
    _temporary_tables.get([]).append(path)
    return write_table(df, path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that `stage` created inside this block.

    Write any results before the block exits, so that no query plan still depends on these tables.
    """
    staged_paths: list[str] = []
    token = _temporary_tables.set(staged_paths)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        for path in staged_paths:
            file_system, hadoop_path = files.resolve_path(spark, path)
            file_system.delete(hadoop_path, True)
