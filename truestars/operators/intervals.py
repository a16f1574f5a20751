"""Join and merge overlapping time intervals without an all-pairs comparison per key.

Intervals are half-open: [start, end). A null start or end is unbounded on that side. Empty
intervals and rows with a null key never overlap anything. Both inputs are scanned several times,
so stage them if they are expensive to compute.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    stack,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from truestars.operators.ordered import with_preceding_aggregates
from truestars.operators.skew import salted_join
from truestars.sources.workspace import stage

# Sentinel in epoch microseconds, larger than any valid timestamp.
_UNBOUNDED_TIME = 1 << 60

# Bin width grows by a factor of eight per level.
_BITS_PER_LEVEL = 3


class Periods(NamedTuple):
    """A DataFrame and the names of its interval start and end timestamp columns."""

    rows: DataFrame
    start: str
    end: str

    def in_micros(self) -> DataFrame:
        """Return the rows with non-null `_start` and `_end` bounds in epoch microseconds."""
        return self.rows.withColumns(
            {
                "_start": coalesce(unix_micros(self.start), lit(-_UNBOUNDED_TIME)),
                "_end": coalesce(unix_micros(self.end), lit(_UNBOUNDED_TIME)),
            }
        )

    def matchable(self, keys: Sequence[str]) -> DataFrame:
        """Return the `in_micros` rows that have non-null keys and a non-empty interval."""
        return self.in_micros().dropna(subset=list(keys)).filter("_start < _end")


def overlap_join(
    left: Periods, right: Periods, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join left and right rows that have equal keys and overlapping intervals.

    With `how="left"`, unmatched left rows appear once, with nulls. When two intervals overlap,
    one contains the other's start; on equal starts, the left is treated as the containing one.
    The result is therefore the union of two disjoint point-in-interval joins and needs no
    deduplication.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"an overlap join is inner or left, not {how}")
    right_cols = right.rows.drop(*keys).columns
    if conflicting_cols := sorted(set(right_cols) & set(left.rows.columns)):
        raise ValueError(
            f"both sides of the overlap join have {', '.join(conflicting_cols)}"
        )
    left_df = left.matchable(keys)
    right_df = right.matchable(keys)
    shifted_right = right_df.withColumn("_start", col("_start") + 1)
    pairs = _join_on_start_in_period(right_df, left_df, keys).unionByName(
        _join_on_start_in_period(left_df, shifted_right, keys)
    )
    pairs = pairs.select(*left.rows.columns, *right_cols)
    if how == "inner":
        return pairs
    pairs = stage(pairs)
    join_keys = [*keys, "_start", "_end"]
    matched = left._replace(rows=pairs).in_micros().select(join_keys).distinct()
    unmatched = salted_join(left.in_micros(), matched, join_keys, "left_anti").drop(
        "_start", "_end"
    )
    return pairs.unionByName(unmatched, allowMissingColumns=True)


def count_overlaps(
    left: Periods, right: Periods, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Add `count_col` to each left row: the number of overlapping right rows with the same key.

    A sweep line avoids generating pairs, so the work stays linear even if all intervals of a key
    overlap. The count is the intervals started before the row's end minus those ended by its start.
    """

    def to_events(
        df: DataFrame, time_col: str, priority: int, *extra_cols: str
    ) -> DataFrame:
        return df.select(
            *keys, col(time_col).alias("_at"), lit(priority).alias("_turn"), *extra_cols
        )

    # Tie-break order at equal timestamps: interval ends, then queries, then interval starts.
    end_event, ended_query, started_query, start_event = range(4)
    bounds = ["_start", "_end"]
    event_type = col("_turn")
    left_df = left.matchable(keys).select(*keys, *bounds).distinct()
    right_df = right.matchable(keys)
    queries = to_events(left_df, "_start", ended_query, *bounds).union(
        to_events(left_df, "_end", started_query, *bounds)
    )
    events = to_events(right_df, "_end", end_event).union(
        to_events(right_df, "_start", start_event)
    )
    running_totals = with_preceding_aggregates(
        queries.unionByName(
            events.groupBy(events.columns).count(), allowMissingColumns=True
        ),
        keys,
        ["_at", "_turn", *bounds],
        {
            "_begun": when(event_type == start_event, col("count")),
            "_over": when(event_type == end_event, col("count")),
        },
    )
    signed_count = when(event_type == started_query, col("_begun")).otherwise(
        -col("_over")
    )
    counts = (
        running_totals.dropna(subset=bounds)
        .groupBy(*keys, *bounds)
        .agg(F.sum(signed_count).alias(count_col))
    )
    joined = salted_join(left.in_micros(), counts, [*keys, *bounds], "left")
    return joined.select(*left.rows.columns, zeroifnull(count_col).alias(count_col))


def merge_periods(
    periods: Periods, keys: Sequence[str], min_active: int = 1
) -> DataFrame:
    """Return the maximal time ranges in which at least `min_active` intervals of a key are active.

    By default this is their union, with adjacent intervals merged. Each output row has the `keys`,
    the start and end columns, the `peak` concurrency, and the `period_count` of intervals that
    overlap it. Duplicate rows are counted separately. Uses two sweep-line passes over the
    endpoints, each of which can distribute a single key across many tasks.
    """
    if min_active < 1:
        raise ValueError("at least one period must be open")
    event_time = col("_at")
    delta = col("_step")
    active_before = col("_open")
    endpoints = stack(lit(2), col("_start"), lit(1), col("_end"), lit(-1))
    events = (
        periods.matchable(keys)
        .select(*keys, endpoints.alias("_at", "_step"))
        .groupBy(*keys, event_time)
        .agg(F.sum(delta).alias("_step"), count_if(delta > 0).alias("_begun"))
    )
    active_after = active_before + delta
    running_totals = with_preceding_aggregates(
        events, keys, [event_time], {"_open": delta}
    )
    range_events = running_totals.filter(
        greatest(active_before, active_after) >= min_active
    )
    with_range_id = with_preceding_aggregates(
        range_events,
        keys,
        [event_time],
        {"_stretch": (active_after < min_active).cast("long")},
    )
    new_period_count = when(active_before < min_active, active_after).when(
        active_after >= min_active, col("_begun")
    )

    def micros_to_timestamp(micros: Column) -> Column:
        return timestamp_micros(when(F.abs(micros) < _UNBOUNDED_TIME, micros))

    merged = with_range_id.groupBy(*keys, "_stretch").agg(
        micros_to_timestamp(F.min(event_time)).alias(periods.start),
        micros_to_timestamp(F.max(event_time)).alias(periods.end),
        F.max(active_after).alias("peak"),
        F.sum(new_period_count).alias("period_count"),
    )
    return merged.drop("_stretch")


def _join_on_start_in_period(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row of `points` to the rows of `intervals` that contain its `_start`.

    Each interval is assigned to one or two bins at the smallest bin width that fits it. Each point
    probes its own bin at every level in use, so it is only compared with nearby intervals.
    """
    min_start, max_start = points.agg(F.min("_start"), F.max("_start")).first()
    lower, upper = col("_first"), col("_last")
    clipped_bounds = {
        "_first": greatest("_start", lit(min_start)),
        "_last": least(col("_end") - 1, lit(max_start)),
    }
    level = ceil(length(F.bin(upper - lower)) / _BITS_PER_LEVEL).cast("int")
    clipped = (
        intervals.withColumns(clipped_bounds)
        .filter(lower <= upper)
        .withColumn("_level", level)
    )
    levels = clipped.agg(collect_set("_level")).first()[0]

    def get_bin(micros: Column) -> Column:
        return call_function("shiftright", micros, col("_level") * _BITS_PER_LEVEL)

    binned = clipped.withColumn(
        "_bin", explode(sequence(get_bin(lower), get_bin(upper)))
    )
    probes = points.withColumn("_level", explode(lit(levels).cast("array<int>")))
    candidates = salted_join(
        probes.withColumn("_bin", get_bin(col("_start"))),
        binned.drop("_start", "_end"),
        [*keys, "_level", "_bin"],
    )
    return candidates.filter(col("_start").between(lower, upper))
