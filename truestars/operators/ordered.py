"""Order-dependent operators that never need all rows of a key in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    zeroifnull,
)

from truestars.sources.workspace import materialize

_BLOCK = "_block"


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over each key's preceding rows (0 and NULL for its first row).

    A plain window sorts each key in one task. Instead, rows are range-partitioned into evenly
    sized blocks by (`keys`, `order_by`) and aggregated per block. A key that spans several blocks
    carries over the aggregates of its preceding blocks. `keys` must be non-null, and `order_by`
    must be unique within a key. Without `keys`, the whole table is treated as one group.
    """
    if not keys:
        with_dummy_key = df.withColumn("_table", lit(0))
        return with_preceding_aggregates(
            with_dummy_key, ["_table"], order_by, sums, maxima
        ).drop("_table")
    maxima = maxima or {}
    aggregates = {name: F.sum(value) for name, value in sums.items()}
    aggregates |= {name: F.max(value) for name, value in maxima.items()}
    partitioned = df.repartitionByRange(*keys, *order_by)
    blocks = materialize(partitioned.withColumn(_BLOCK, spark_partition_id()))

    def build_preceding_window(
        partition_cols: Sequence[str], order_cols: Sequence[Column | str]
    ):
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    block_window = build_preceding_window(keys, [_BLOCK])
    carryover = (
        blocks.groupBy(*keys, _BLOCK)
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .select(
            *keys,
            _BLOCK,
            count("*").over(block_window).alias("_earlier_blocks"),
            *[
                F.sum(name).over(block_window).alias(f"_carried_{name}")
                for name in sums
            ],
            *[
                F.max(name).over(block_window).alias(f"_carried_{name}")
                for name in maxima
            ],
        )
        .filter(col("_earlier_blocks") > 0)
    )
    row_window = build_preceding_window([*keys, _BLOCK], order_by)
    partials = blocks.withColumns(
        {name: expr.over(row_window) for name, expr in aggregates.items()}
    )
    # Only a block's first key can start in an earlier block, so `carryover` has at most one row
    # per block and is safe to broadcast.
    return partials.join(broadcast(carryover), [*keys, _BLOCK], "left").select(
        *df.columns,
        *[
            (zeroifnull(name) + zeroifnull(f"_carried_{name}")).alias(name)
            for name in sums
        ],
        *[greatest(name, f"_carried_{name}").alias(name) for name in maxima],
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based rank in `rank_col`.

    Spark pushes a rank limit of up to 1000 down before the shuffle, so each task emits at most
    `n` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
    return top_rows.withColumn(rank_col, col(rank_col).cast("long"))
