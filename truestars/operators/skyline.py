"""Compute the skyline (Pareto frontier) of each group over up to three criteria.

A naive theta join compares all pairs of rows; this algorithm generates no pairs. Points are split
into bands by the second criterion, and a sweep along the first tracks each band's running maximum
of the third. A point is dominated if a better band has already reached a value at least as high,
which prunes most points. Bands are subdivided until each contains a single point, so the result is
exact after a logarithmic number of passes, even if every point is on the skyline. All sweeps are
running maxima over evenly sized blocks, so no single task has to hold an entire group.

Without pruning, the same passes aggregate a join on two inequalities: each of a point's dominators
is counted in exactly one pass, the first that assigns the two points to different bands.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    get,
    greatest,
    lit,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from truestars.operators.ordered import with_preceding_aggregates
from truestars.operators.skew import salted_join
from truestars.sources.workspace import stage

_BAND_BITS = 5

# Dominator passes track whole structs as well as counts, so they use fewer bands.
_DOMINATOR_BAND_BITS = 4

_AXES = ("_first", "_second", "_third")


def skyline(
    df: DataFrame, group_cols: Sequence[str], criteria: Sequence[Column]
) -> DataFrame:
    """Return the rows that are not dominated by any other row in their group.

    A row dominates another if it is at least as high in all `criteria` and higher in one. Up to
    three numeric criteria are supported; negate one to minimize it. Rows that tie on all criteria
    are kept or dropped together. Rows with a null or NaN criterion are excluded and dominate
    nothing. Null is a valid group key. `df` is scanned more than once.
    """
    if not 0 < len(criteria) <= len(_AXES):
        raise ValueError(f"a skyline has 1 to {len(_AXES)} criteria")
    coordinates = dict(zip(_AXES, [*criteria, lit(0), lit(0)]))
    group_key = struct(*group_cols) if group_cols else lit(0)
    keyed_df = df.withColumns({"_group": group_key, **coordinates}).dropna(
        subset=list(_AXES)
    )
    keys = ["_group", *_AXES]

    points, rank_bits = _rank_points(
        keyed_df.select(keys).distinct(), ("_second", "_first", "_third")
    )
    for remaining_bits in range(rank_bits, 0, -_BAND_BITS):
        points = stage(_drop_cross_band_dominated(points, remaining_bits))
    return salted_join(keyed_df, points.select(keys), keys).select(df.columns)


def with_dominator_stats(
    df: DataFrame,
    group_cols: Sequence[str],
    criteria: tuple[Column, Column],
    value: Column,
) -> DataFrame:
    """Add each row's dominator count as `rival_count` and their maximum `value` as `best_offer`.

    Dominance is weak: a row's dominators are the rows in its group that are at least as high in
    both `criteria`, including itself and duplicates. `best_offer` ignores nulls; pass a struct as
    `value` to also identify the source row. Rows with a null or NaN criterion have no dominators
    and dominate nothing. Null is a valid group key. `df` is scanned more than once.
    """
    axes = list(_AXES[:2])
    group_key = struct(*group_cols) if group_cols else lit(0)
    keyed_df = df.withColumns(
        {"_group": group_key, **dict(zip(axes, criteria, strict=True))}
    )
    keys = ["_group", *axes]

    grouped = keyed_df.dropna(subset=axes).groupBy(keys)
    point_stats_df = grouped.agg(
        count("*").alias("_rows"), F.max(value).alias("_offer")
    )
    points, rank_bits = _rank_points(point_stats_df, axes[::-1])
    points = points.withColumns({"_rivals": col("_rows"), "_best": col("_offer")})
    for remaining_bits in range(rank_bits, 0, -_DOMINATOR_BAND_BITS):
        points = stage(_with_cross_band_dominators(points, remaining_bits))
    joined_df = salted_join(
        keyed_df, points.select(*keys, "_rivals", "_best"), keys, "left"
    )
    stat_cols = {"rival_count": zeroifnull("_rivals"), "best_offer": col("_best")}
    return joined_df.withColumns(stat_cols).select(
        *df.drop(*stat_cols).columns, *stat_cols
    )


def _rank_points(points: DataFrame, axes: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the points with a descending `_rank` per group, and the maximum rank's bit length."""
    order = list(map(desc, axes))
    ranked_df = stage(
        with_preceding_aggregates(points, ["_group"], order, {"_rank": lit(1)})
    )
    return ranked_df, (ranked_df.agg(F.max("_rank")).first()[0] or 0).bit_length()


def _assign_bands(points: DataFrame, rank_bits: int, band_bits: int) -> DataFrame:
    """Split each range of `2 ** rank_bits` ranks (`_stretch`) into `2 ** band_bits` bands."""
    return points.withColumns(
        {
            "_stretch": shiftright("_rank", rank_bits),
            "_band": (
                shiftright("_rank", rank_bits - band_bits) % (1 << band_bits)
            ).cast("int"),
        }
    )


def _with_cross_band_dominators(points: DataFrame, rank_bits: int) -> DataFrame:
    """Run one pass, accumulating each point's dominators from better bands in its rank range."""
    band_bits = min(rank_bits, _DOMINATOR_BAND_BITS)
    band = col("_band")
    bands = range(1 << band_bits)
    counts = {f"_rows_{n}": when(band < n, col("_rows")) for n in bands}
    maxima = {f"_offer_{n}": when(band < n, col("_offer")) for n in bands}
    banded_df = _assign_bands(points, rank_bits, band_bits)
    order = list(map(desc, _AXES[:2]))
    running_df = with_preceding_aggregates(
        banded_df, ["_group", "_stretch"], order, counts, maxima
    )
    updates = {
        "_rivals": col("_rivals") + get(array(*counts), band),
        "_best": greatest("_best", get(array(*maxima), band)),
    }
    return running_df.withColumns(updates).select(points.columns)


def _drop_cross_band_dominated(points: DataFrame, rank_bits: int) -> DataFrame:
    """Run one pass, dropping points dominated by a point in a better band of their rank range."""
    band_bits = min(rank_bits, _BAND_BITS)
    band, third = col("_band"), col("_third")
    banded_df = _assign_bands(points, rank_bits, band_bits)
    maxima = {f"_above_{n}": when(band < n, third) for n in range(1 << band_bits)}
    order = [desc(axis) for axis in _AXES]
    running_df = with_preceding_aggregates(
        banded_df, ["_group", "_stretch"], order, {}, maxima
    )
    preceding_max = get(array(*maxima), band)
    return running_df.filter(coalesce(preceding_max < third, lit(True))).select(
        points.columns
    )
