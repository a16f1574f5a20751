"""Distributed computation of exact, linearly interpolated quantiles.

Spark's `percentile` holds every distinct value of a group in one task. This module first builds
a histogram with narrow bins, then searches only the bins that contain a target rank.
"""

import math
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    floor,
    least,
    lit,
    log1p,
    signum,
    struct,
    when,
)

from truestars.functions.numbers import finite_or_null

# Bins are about 0.2% wide: small integers get one each, and 45,000 cover the bigint range.
_BINS_PER_LOG_UNIT = 512
_SPLITS_PER_BIN = 4096


class Quantile(NamedTuple):
    """The two values that bracket a quantile, and the interpolation weight of the upper one."""

    lower: Column
    upper: Column
    weight: Column

    @classmethod
    def from_struct(cls, column: str) -> "Quantile":
        """Build a quantile from a struct column produced by `group_quantiles`."""
        return cls(*[col(column)[field] for field in cls._fields])

    @property
    def value(self) -> Column:
        """The interpolated quantile."""
        return self.lower + (self.upper - self.lower) * self.weight

    def capped(self, cap: Column) -> "Quantile":
        """Return the same quantile of the capped values, relying on capping to preserve order."""
        return Quantile(least(self.lower, cap), least(self.upper, cap), self.weight)


class _Bin(NamedTuple):
    low: float
    high: float
    rows: int


def table_quantiles(
    df: DataFrame, column: str, probs: Sequence[float]
) -> list[Quantile]:
    """Compute table-wide quantiles of a column's finite values, or nulls if there are none.

    Each pass rescans `df` and collects only a histogram. Counts and vote totals usually
    take one pass, continuous values two or three.
    """
    values_df = _finite_values(df, column, by=())
    bins = _compute_histogram(values_df, _magnitude_bin())
    max_rank = sum(bin_.rows for bin_ in bins) - 1
    positions = [max_rank * prob for prob in probs]
    ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    values_by_rank = _find_values_at_ranks(values_df, bins, ranks)

    def value_at(rank: int) -> Column:
        return lit(values_by_rank.get(rank)).cast("double")

    return [
        Quantile(value_at(math.floor(p)), value_at(math.ceil(p)), lit(p % 1))
        for p in positions
    ]


def group_quantiles(
    df: DataFrame, by: Sequence[str], column: str, **probs: float
) -> DataFrame:
    """Return one row per group with finite values and a `Quantile` struct per named probability."""
    counts = (
        _finite_values(df, column, by)
        .groupBy(*by, "_value")
        .agg(count("*").alias("_rows"))
    )
    counts = counts.withColumn("_band", _magnitude_bin())

    positions = {name: (col("_total") - 1) * prob for name, prob in probs.items()}

    def contains_rank(rank: Column) -> Column:
        return (col("_below") <= rank) & (rank < col("_below") + col("_rows"))

    def count_preceding(window) -> Column:
        return F.sum("_rows").over(window) - col("_rows")

    group_window = Window.partitionBy(*by)
    ranks = array(
        *[round_fn(p) for p in positions.values() for round_fn in (floor, ceil)]
    )
    target_bins = (
        counts.groupBy(*by, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("_total", F.sum("_rows").over(group_window))
        .withColumn("_below", count_preceding(group_window.orderBy("_band")))
        .filter(exists(ranks, contains_rank))
        .drop("_rows")
    )
    bin_window = Window.partitionBy(*by, "_band").orderBy("_value")
    ranked_df = counts.join(target_bins, [*by, "_band"])
    ranked_df = ranked_df.withColumn(
        "_below", col("_below") + count_preceding(bin_window)
    )

    def quantile_at(position: Column) -> Column:
        return struct(
            F.max(when(contains_rank(floor(position)), col("_value"))).alias("lower"),
            F.max(when(contains_rank(ceil(position)), col("_value"))).alias("upper"),
            F.max(position % 1).alias("weight"),
        )

    return ranked_df.groupBy(*by).agg(
        *[quantile_at(p).alias(name) for name, p in positions.items()]
    )


def group_medians(
    df: DataFrame, by: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Return one row per group, with the exact median of `column` as `output_col`."""
    medians = group_quantiles(df, by, column, median=0.5)
    return medians.select(*by, Quantile.from_struct("median").value.alias(output_col))


def _finite_values(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    values_df = df.select(
        *by, finite_or_null(col(column).cast("double")).alias("_value")
    )
    return values_df.filter(col("_value").isNotNull())


def _magnitude_bin() -> Column:
    return floor(signum("_value") * log1p(F.abs("_value")) * _BINS_PER_LOG_UNIT)


def _compute_histogram(df: DataFrame, bin_id: Column) -> list[_Bin]:
    histogram_df = df.groupBy(bin_id).agg(F.min("_value"), F.max("_value"), count("*"))
    return sorted(_Bin(*row[1:]) for row in histogram_df.collect())


def _find_values_at_ranks(
    df: DataFrame, bins: Sequence[_Bin], ranks: Collection[int], offset: int = 0
) -> dict[int, float]:
    """Find the value at each rank by recursively splitting its bin down to one distinct value."""
    values_by_rank = {}
    for low, high, row_count in bins:
        ranks_in_bin = [rank for rank in ranks if offset <= rank < offset + row_count]
        if low == high:
            values_by_rank |= dict.fromkeys(ranks_in_bin, low)
        elif ranks_in_bin:
            sub_bin_id = floor((col("_value") - low) / (high - low) * _SPLITS_PER_BIN)
            sub_bins = _compute_histogram(
                df.filter(col("_value").between(low, high)), sub_bin_id
            )
            values_by_rank |= _find_values_at_ranks(df, sub_bins, ranks_in_bin, offset)
        offset += row_count
    return values_by_rank
