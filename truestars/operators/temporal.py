"""Temporal joins: as-of (point-in-time) joins and nearest-timestamp joins."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)

from truestars.columns import require_columns
from truestars.operators.ordered import with_preceding_aggregates
from truestars.operators.skew import scalar_columns, get_shuffle_partitions
from truestars.sources.workspace import stage

VALID_FROM, VALID_TO = "valid_from", "valid_to"

# The range-partitioning sort key packs a hash of the join key above the epoch second.
_KEY_BITS, _SECOND_BITS = 30, 32
_MAX_SECOND = (1 << _SECOND_BITS) - 1

_RANGES_PER_PARTITION = 2
_SAMPLES_PER_RANGE = 20


@dataclass(frozen=True)
class MatchWindow:
    """The time window in which `nearest_join` searches for a match.

    `direction` is `backward`, `forward` or `either`; with `either`, ties go to the earlier row.
    `tolerance` is the maximum time difference, and `strict` excludes exact timestamp matches.
    """

    direction: str = "either"
    tolerance: timedelta | None = None
    strict: bool = False

    def __post_init__(self):
        if self.direction not in ("backward", "forward", "either"):
            raise ValueError(
                f"the direction is backward, forward or either, not {self.direction}"
            )
        if self.strict and self.direction == "either":
            raise ValueError("a strict search looks either backward or forward")
        if self.tolerance is not None and self.tolerance < timedelta(0):
            raise ValueError("the tolerance must not be negative")


def validity_periods(
    changes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Convert a change log into SCD Type 2 versions valid over [`valid_from`, `valid_to`).

    Changes are ordered by the event time in `time_col`, regardless of arrival order. A null time
    means an unbounded start. Changes with the same key and timestamp are deduplicated, keeping the
    highest `tie_break`. The latest version has a null `valid_to`. Rows with a null key are dropped.
    """
    keyed_changes = changes.dropna(subset=list(keys)).withColumnRenamed(
        time_col, VALID_FROM
    )
    top_change = _pick_by_tie_break(keyed_changes.drop(*keys).columns, tie_break)
    deduped = (
        keyed_changes.groupBy(*keys, VALID_FROM)
        .agg(top_change.alias("_won"))
        .select(*keys, "_won.*")
    )
    max_exprs = {VALID_TO: -unix_micros(VALID_FROM)}
    versions = with_preceding_aggregates(
        deduped, keys, [desc(VALID_FROM)], {}, max_exprs
    )
    return versions.select(
        *keyed_changes.columns, timestamp_micros(-col(VALID_TO)).alias(VALID_TO)
    )


def as_of_join(
    events: DataFrame, versions: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Left join each event to the single version of its key that was valid at `time_col`.

    `versions` holds periods as produced by `validity_periods`; gaps are allowed but overlaps are
    not. The added columns are null if no version was valid or the event has a null key or time.

    Instead of a range join, both sides are unioned and shuffled once, and the latest version is
    forward-filled onto each event. Rows are split into ranges of roughly equal size, so a hot key,
    or even a single hot timestamp, is spread across many tasks. Each version is replicated only to
    the ranges that its validity period overlaps.
    """
    require_columns(events, [*keys, time_col], "the events")
    require_columns(versions, [*keys, VALID_FROM, VALID_TO], "the versions")
    added_cols = versions.drop(*keys).columns
    if conflicting_cols := sorted(set(added_cols) & set(events.columns)):
        raise ValueError(
            f"both sides of the as-of join have {', '.join(conflicting_cols)}"
        )

    # Equal numbers of different types hash differently, so cast the join keys to the events' types.
    typed_keys = [
        col(key).try_cast(events.schema[key].dataType).alias(key) for key in keys
    ]
    version_rows = stage(
        versions.select(*typed_keys, *added_cols).dropna(subset=list(keys))
    ).select(
        *keys,
        col(VALID_FROM).alias("_time"),
        struct(*added_cols).alias("_version"),
        _range_sort_key(keys, VALID_FROM, 0).alias("_from"),
        _range_sort_key(keys, VALID_TO, _MAX_SECOND).alias("_to"),
    )
    sort_key = _range_sort_key(keys, time_col, 0)
    event_rows = events.withColumns(
        {"_time": col(time_col), "_from": sort_key, "_to": sort_key}
    )
    bounds = _sample_range_bounds(
        event_rows.select("_from").union(version_rows.select("_from"))
    )
    range_indices = {
        "_from": _range_index(bounds, col("_from")),
        "_to": _range_index(bounds, col("_to") + 1),
    }

    first, last = col("_from"), col("_to")
    salted_index = first + pmod(F.hash(*scalar_columns(events)), last - first + 1)
    salted_events = event_rows.withColumns(range_indices).withColumn(
        "_slice", salted_index
    )
    replicated_versions = version_rows.withColumns(range_indices).withColumn(
        "_slice", explode(sequence(first, last))
    )
    merged = salted_events.unionByName(replicated_versions, allowMissingColumns=True)

    is_event = isnull("_version")
    time_window = Window.partitionBy("_slice", *keys).orderBy("_time", is_event)
    running_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    matched = merged.withColumn(
        "_last", F.last("_version", True).over(running_window)
    ).filter(is_event)
    version = col("_last")
    is_valid = isnotnull(time_col) & coalesce(
        col(time_col) < version[VALID_TO], lit(True)
    )
    return matched.select(
        *events.columns,
        *[when(is_valid, version[name]).alias(name) for name in added_cols],
    )


def nearest_join(
    events: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    candidate_time_col: str,
    match_window: MatchWindow = MatchWindow(),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Left join each event to the nearest candidate with the same key within `match_window`.

    `time_col` and `candidate_time_col` name the timestamp columns of the two sides. Candidates with
    the same key and timestamp are deduplicated, keeping the highest `tie_break`. Null keys and
    timestamps never match, and unmatched events get nulls in the added columns.

    Each candidate is the nearest match over one contiguous period, which ends at or halfway to its
    neighbours. The join therefore reduces to an `as_of_join` and handles hot keys on both sides.
    """
    require_columns(candidates, [*keys, candidate_time_col], "the marks")
    added_cols = candidates.drop(*keys).columns
    if conflicting_cols := sorted(set(added_cols) & set(events.columns)):
        raise ValueError(
            f"both sides of the nearest join have {', '.join(conflicting_cols)}"
        )
    deduped = (
        candidates.dropna(subset=[*keys, candidate_time_col])
        .groupBy(*keys, unix_micros(candidate_time_col).alias("_at"))
        .agg(_pick_by_tie_break(added_cols, tie_break).alias("_mark"))
    )
    temp_names = {name: f"_own_{name}" for name in (VALID_FROM, VALID_TO)}
    periods = _nearest_match_periods(deduped, keys, match_window)
    joined = as_of_join(
        events.withColumnsRenamed(temp_names),
        periods,
        keys,
        temp_names.get(time_col, time_col),
    )
    event_cols = [
        col(temp_names.get(name, name)).alias(name) for name in events.columns
    ]
    return joined.select(*event_cols, "_mark.*")


def _nearest_match_periods(
    candidates: DataFrame, keys: Sequence[str], match_window: MatchWindow
) -> DataFrame:
    """Compute the period in which each `_mark` is the nearest match. `_at` is in microseconds."""
    ts = col("_at")
    prev_ts = col("_before")
    next_ts = -col("_after")
    use_midpoint = match_window.direction == "either"
    strict_offset = int(match_window.strict)
    start = ts + strict_offset
    end = ts - strict_offset
    if match_window.direction != "backward":
        candidates = with_preceding_aggregates(
            candidates, keys, [ts], {}, {"_before": ts}
        )
        start = (
            shiftright(prev_ts + ts, 1) if use_midpoint else prev_ts - strict_offset
        ) + 1
    if match_window.direction != "forward":
        candidates = with_preceding_aggregates(
            candidates, keys, [ts.desc()], {}, {"_after": -ts}
        )
        end = (
            shiftright(ts + next_ts, 1) if use_midpoint else next_ts + strict_offset - 1
        )
    if match_window.tolerance is not None:
        tolerance_micros = match_window.tolerance // timedelta(microseconds=1)
        start = greatest(start, ts - tolerance_micros)
        end = least(end, ts + tolerance_micros)
    return candidates.filter(coalesce(start <= end, lit(True))).select(
        *keys,
        "_mark",
        timestamp_micros(start).alias(VALID_FROM),
        timestamp_micros(end + 1).alias(VALID_TO),
    )


def _pick_by_tie_break(columns: Sequence[str], tie_break: Sequence[str]) -> Column:
    """Pick one struct of `columns` per group: by highest `tie_break` if given, else the maximum."""
    record = struct(*columns)
    return max_by(record, struct(*tie_break)) if tie_break else F.max(record)


def _range_sort_key(keys: Sequence[str], time_col: str, second_if_null: int) -> Column:
    """Build a range-partitioning sort key that is non-decreasing in time for each join key."""
    second = coalesce(unix_seconds(time_col), lit(second_if_null))
    hash_prefix = shiftleft(
        shiftrightunsigned(xxhash64(*keys), 64 - _KEY_BITS), _SECOND_BITS
    )
    return hash_prefix + least(greatest(second, lit(0)), lit(_MAX_SECOND))


def _sample_range_bounds(sort_keys: DataFrame) -> list[int]:
    """Estimate range upper bounds from a bounded sample. A hot sort key yields repeated bounds.

    The bounds only affect load balancing: any bounds give the same join result.
    """
    sample_size = (
        _SAMPLES_PER_RANGE * _RANGES_PER_PARTITION * get_shuffle_partitions(sort_keys)
    )
    sample = sort_keys.sample(
        min(1.0, sample_size / max(sort_keys.count(), 1)), seed=0
    ).toArrow()
    return sorted(sample.column(0).to_pylist())[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _range_index(bounds: Sequence[int], sort_key: Column) -> Column:
    """Count the ascending `bounds` that are less than `sort_key`, using binary search."""
    bounds_array = from_json(lit(json.dumps(bounds)), "array<long>")
    steps = lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])
    return aggregate(
        steps,
        lit(0),
        lambda n, step: when(
            get(bounds_array, n + step - 1) < sort_key, n + step
        ).otherwise(n),
    )
