"""Deterministic deduplication. `dropDuplicates` would keep an arbitrary row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, struct


def keep_first(
    df: DataFrame,
    order_col: str,
    keys: Sequence[str] | None = None,
    **aggregates: Column
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the lowest `order_col`. Nulls compare equal.

    Without `keys`, all other columns are compared. `aggregates` add or replace columns with
    group-level values, such as `copies=F.count("*")`. Partial aggregation runs before the
    shuffle, so a key with millions of duplicates shuffles only one row per task.
    """
    if keys is None:
        keys = [
            name for name in df.columns if name != order_col and name not in aggregates
        ]
    value_cols = [
        name for name in df.columns if name not in (*keys, order_col, *aggregates)
    ]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    if value_cols:
        # The struct prevents column pruning, so all downstream consumers can reuse one shuffle.
        first_row = min_by(struct(order_col, *value_cols), order_col).alias("_first")
        deduplicated = (
            df.groupBy(*keys).agg(first_row, *agg_exprs).select("*", "_first.*")
        )
    else:
        deduplicated = df.groupBy(*keys).agg(
            F.min(order_col).alias(order_col), *agg_exprs
        )
    return deduplicated.select(*dict.fromkeys([*df.columns, *aggregates]))
