"""Tests that skylines and dominator statistics match a brute-force pairwise comparison."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tests.builders import create_df
from tests.compare import assert_same_rows
from truestars.operators.skyline import skyline, with_dominator_stats


def brute_force_skyline(rows, num_dims):
    valid_rows = [
        row
        for row in rows
        if all(v is not None and v == v for v in row[2 : 2 + num_dims])
    ]

    def dominates(a, b):
        point_a = a[2 : 2 + num_dims]
        point_b = b[2 : 2 + num_dims]
        return (
            a[1] == b[1]
            and point_a != point_b
            and all(map(float.__ge__, point_a, point_b))
        )

    return [
        row
        for row in valid_rows
        if not any(dominates(other, row) for other in valid_rows)
    ]


@pytest.mark.parametrize("width", [2, 3])
def test_skyline_matches_brute_force_with_ties_and_nulls(spark, as_if_large, width):
    rng = random.Random(width)

    def random_point():
        x, y = rng.randint(-25, 25), rng.randint(-25, 25)
        z = -x - y + rng.randint(0, 3)
        return [rng.choice([None, math.nan, *[float(v)] * 60]) for v in (x, y, z)]

    rows = [
        (n, rng.choice([None, "", *["hot"] * 8]), *random_point()) for n in range(2000)
    ]
    rows += [*rows[:50], (-1, "zeros", 0.0, -0.0, 0.0), (-2, "zeros", -0.0, 0.0, -0.0)]
    df = create_df(spark, "id int, shelf string, x double, y double, z double", rows)
    assert_same_rows(
        skyline(df, ["shelf"], [df.x, df.y, df.z][:width]),
        brute_force_skyline(rows, width),
    )


def test_large_skyline_includes_all_non_dominated_points(spark):
    x = col("id") % 200
    y = expr("id div 200 % 200")
    z_on_or_below_plane = -x - y - expr("id div 40000")
    skyline_df = skyline(spark.range(60_000), [], [x, y, z_on_or_below_plane])
    assert tuple(skyline_df.agg(count("*"), F.max("id")).first()) == (40_000, 39_999)


def test_dominator_stats_match_brute_force(spark, as_if_large):
    rng = random.Random(5)

    def random_row(row_id):
        x, y = (
            rng.choice([None, math.nan, -0.0, *[rng.randint(-12, 12) / 2] * 30])
            for _ in "xy"
        )
        return (
            row_id,
            rng.choice([None, "", *["hot"] * 8]),
            x,
            y,
            rng.choice([None, rng.randrange(999)]),
        )

    rows = [random_row(n) for n in range(900)]
    rows += rows[:40]

    def expected_stats(row):
        peers = [r for r in rows if r[1] == row[1] and None not in (*r[2:4], *row[2:4])]
        offers = [r[4] for r in peers if r[2] >= row[2] and r[3] >= row[3]]
        return (
            row[0],
            len(offers),
            max((o for o in offers if o is not None), default=None),
        )

    df = create_df(
        spark, "id int, shelf string, x double, y double, best_offer int", rows
    )
    stats_df = with_dominator_stats(df, ["shelf"], (df.x, df.y), df.best_offer)
    assert_same_rows(
        stats_df.select("id", "rival_count", "best_offer"),
        list(map(expected_stats, rows)),
    )


def test_dominator_stats_scale_to_one_large_group(spark):
    x, y = col("id") % 250, expr("id div 250")
    stats_df = with_dominator_stats(spark.range(250**2), [], (x, y), -col("id"))
    is_correct = (stats_df.rival_count == (250 - x) * (250 - y)) & (
        stats_df.best_offer == -stats_df.id
    )
    assert stats_df.filter(is_correct).count() == 250**2
