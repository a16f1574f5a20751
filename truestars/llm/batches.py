"""Utilities for running NumPy and Arrow code in Spark tasks on size-limited batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructField

from truestars.operators.skew import scalar_columns

# Keep slices small: intermediate arrays are many times larger than the input text.
SLICE_BYTES = 1 << 21

# Spark's default limit is 64 MB, and each task holds several off-heap copies of a batch.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`. An oversized item gets its own."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        cutoff = np.searchsorted(
            ends, ends[start] - sizes[start] + max_size, side="right"
        )
        stop = max(int(cutoff), start + 1)
        yield slice(start, stop)
        start = stop


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    range_offsets = offsets(counts)
    return np.arange(range_offsets[-1]) + np.repeat(starts - range_offsets[:-1], counts)


def as_lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split `values` into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), values)


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `max_bytes` bytes without splitting any text."""
    for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes):
        yield texts[row_slice]


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap `func` as an Arrow UDF on sanitized text. It must return one result per input text."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in slice_texts(texts, slice_bytes)]
        )

    udf = arrow_udf(apply_in_slices, return_type)
    return lambda text: udf(sanitize_text(text))


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Apply `func` to every batch of `df` and return the element-wise sum.

    Spark aggregates per-partition sums, so at most `size` values are collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += func(batch)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"position": nonzero_indices, "value": total[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "position long, value double")
    sums = partial_sums.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    vector = np.zeros(size)
    vector[sums["position"].to_numpy()] = sums["value"].to_numpy()
    return vector


def row_hash(df: DataFrame) -> Column:
    """Hash all columns, of any type, as a deterministic tiebreaker for rows with equal keys."""

    def to_hashable(field: StructField) -> Column:
        column = col("`" + field.name.replace("`", "``") + "`")
        return column if field.name in scalar_columns(df) else to_json(struct(column))

    columns = list(map(to_hashable, df.schema))
    return xxhash64(*columns, *[column.isNull() for column in columns])


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name
