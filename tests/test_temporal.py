"""Test that as-of and overlap joins match brute-force results without using a cross join."""

import random
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
)

from tests.builders import (
    DAY_MS,
    create_listings_df,
    to_epoch_millis,
    make_review,
    reviews,
    create_df,
)
from tests.compare import assert_same_rows, get_query_plan, collect_rows
from truestars.insights import prices
from truestars.insights.abuse_leads import find_reviews_near_known_abuse
from truestars.insights.listing_changes import (
    find_products_with_inherited_reviews,
    compute_price_change_effects,
)
from truestars.operators.intervals import (
    Periods,
    count_overlaps,
    merge_periods,
    overlap_join,
)
from truestars.operators.temporal import (
    MatchWindow,
    as_of_join,
    nearest_join,
    validity_periods,
)

NOON = datetime(2024, 6, 1, 12)
VERSION_SCHEMA = "key int, valid_from timestamp, valid_to timestamp, value int"
RATING_SCHEMA = "parent_asin string, date_reviewed timestamp, user_rating double"
UPDATE_SCHEMA = (
    "update_id long, changed_at timestamp, is_deleted boolean, parent_asin string, "
    "store string, price string"
)


def day(offset):
    return NOON + timedelta(days=offset)


def random_timestamp(rng):
    """Return a timestamp at a random scale, with frequent ties and one-microsecond gaps."""
    step = rng.choice([1, 10**6, 10**9, 10**11, 10**15])
    return NOON + timedelta(microseconds=rng.randint(-4, 4) * step)


def random_key(rng):
    return rng.choice([None, 0, 0, 0, 0, rng.randint(1, 9), rng.randint(1, 30)])


def test_as_of_join_matches_latest_prior_change(spark, as_if_large):
    rng = random.Random(1)
    changes = [
        (random_key(rng), rng.choice([None, *[random_timestamp(rng)] * 9]), n)
        for n in range(300)
    ]
    events = [
        (n, random_key(rng), rng.choice([None, NOON, random_timestamp(rng)]))
        for n in range(1500)
    ]
    changes_df = create_df(
        spark, "key int, at timestamp, value int", changes + changes[:50]
    )
    versions = validity_periods(changes_df, ["key"], "at", ["value"])
    events_df = create_df(spark, "id int, key long, at timestamp", events * 2)
    joined = as_of_join(events_df, versions, ["key"], "at")

    def expected_version(key, at):
        history = sorted(
            (t or datetime.min, n, t)
            for k, t, n in changes
            if k == key and k is not None
        )
        prior = [change for change in history if at and change[0] <= at]
        if not prior:
            return None, None, None
        return (
            prior[-1][2],
            prior[-1][1],
            next((t for start, _, t in history if start > at), None),
        )

    assert_same_rows(
        joined, [(*event, *expected_version(*event[1:])) for event in events * 2]
    )
    assert "Join" not in get_query_plan(joined)


def test_as_of_join_returns_null_in_gaps_and_at_period_end(spark):
    versions = create_df(
        spark, VERSION_SCHEMA, [(1, day(0), day(2), 10), (1, day(4), None, 20)]
    )
    events = create_df(
        spark, "key int, at timestamp", [(1, day(n)) for n in range(-1, 6)]
    )
    joined = as_of_join(events, versions, ["key"], "at").orderBy("at")
    assert [row.value for row in joined.collect()] == [None, 10, 10, None, None, 20, 20]
    assert as_of_join(events, versions.limit(0), ["key"], "at").count() == 7
    with pytest.raises(ValueError, match="both sides .* have value"):
        as_of_join(events.withColumn("value", lit(0)), versions, ["key"], "at")


@pytest.mark.parametrize("seconds_apart", [0, 60])
def test_as_of_join_spreads_skewed_key_across_partitions(
    spark, as_if_large, seconds_apart
):
    at = timestamp_seconds(col("id") * seconds_apart + 10**9)
    events = spark.range(20_000).select("id", lit(1).alias("key"), at.alias("at"))
    joined = as_of_join(
        events, create_df(spark, VERSION_SCHEMA, [(1, None, None, 7)]), ["key"], "at"
    )
    partition_counts = collect_rows(
        joined.groupBy(spark_partition_id()).agg(count_if(col("value") == 7))
    )
    assert (
        sum(n for _, n in partition_counts) == 20_000
        and max(n for _, n in partition_counts) < 8000
    )


@pytest.mark.parametrize(
    "reach",
    [
        MatchWindow("either"),
        MatchWindow("either", timedelta(seconds=1)),
        MatchWindow("backward", timedelta(0)),
        MatchWindow("backward", strict=True),
        MatchWindow("forward"),
        MatchWindow("forward", timedelta(microseconds=2), strict=True),
    ],
)
def test_nearest_join_matches_closest_row_within_window(spark, as_if_large, reach):
    rng = random.Random(3)
    events, candidates = (
        [
            (n, random_key(rng), rng.choice([None, *[random_timestamp(rng)] * 9]))
            for n in range(count)
        ]
        for count in (1500, 70)
    )
    signs = {"backward": [1], "forward": [-1], "either": [1, -1]}[reach.direction]
    min_gap = timedelta(microseconds=reach.strict)
    max_gap = timedelta.max if reach.tolerance is None else reach.tolerance

    def expected_match(key, at):
        same_key = [
            (n, t) for n, k, t in candidates if k == key and None not in (key, at, t)
        ]
        in_window = [
            (n, t)
            for n, t in same_key
            if any(min_gap <= sign * (at - t) <= max_gap for sign in signs)
        ]
        return min(
            in_window, key=lambda m: (abs(at - m[1]), m[1], -m[0]), default=(None, None)
        )

    left = create_df(spark, "id int, key long, valid_from timestamp", events * 2)
    right = create_df(
        spark, "mark int, key int, then timestamp", candidates + candidates[:9]
    )
    joined = nearest_join(left, right, ["key"], "valid_from", "then", reach, ["mark"])
    assert joined.columns == ["id", "key", "valid_from", "mark", "then"]
    assert_same_rows(
        joined, [(*event, *expected_match(*event[1:])) for event in events * 2]
    )


def test_nearest_join_handles_skewed_key_on_both_sides(spark):
    def create_timeline_df(name, step):
        at = timestamp_seconds("id").alias(name)
        return spark.range(0, 300_001, step).select(lit(1).alias("key"), at)

    joined = nearest_join(
        create_timeline_df("at", 1),
        create_timeline_df("then", 4),
        ["key"],
        "at",
        "then",
    )
    gaps = joined.groupBy(unix_seconds("at") - unix_seconds("then")).count()
    assert dict(collect_rows(gaps)) == {-1: 75_000, 0: 75_001, 1: 75_000, 2: 75_000}


@pytest.mark.parametrize(
    "options", [{"direction": "up"}, {"strict": True}, {"tolerance": timedelta(-1)}]
)
def test_match_window_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        MatchWindow(**options)


def test_abuse_leads_include_nearby_product_reviews_and_later_account_reviews(spark):
    review_specs = [
        ("A", "bad", 0),
        ("A", "x", -3),
        ("A", "y", 3.5),
        ("B", "bad", 90),
        ("B", "bad", -1),
    ]
    review_specs += [("A", "cleared", 0), (None, None, 0), (None, None, 0)]
    rows = [
        make_review(
            n, product, user, timestamp=to_epoch_millis(day(offset).isoformat())
        )
        for n, (product, user, offset) in enumerate(review_specs)
    ]
    verdict_rows = [(0, True), (1, None), (5, False), (6, True), (99, True)]
    verdicts = create_df(spark, "review_seq long, is_abusive boolean", verdict_rows)
    assert_same_rows(
        find_reviews_near_known_abuse(
            reviews(spark, [*rows, make_review(8, timestamp=None)]), verdicts
        ),
        [
            (1, "A", "x", day(-3), 0, -3 * DAY_MS, None, None),
            (3, "B", "bad", day(90), None, None, 0, 90 * DAY_MS),
        ],
    )


@pytest.mark.parametrize("at_least", [1, 3])
def test_merge_periods_returns_intervals_meeting_min_concurrency(
    spark, as_if_large, at_least
):
    rng, unbounded = random.Random(4), 1000
    starts = [(random_key(rng), rng.randrange(200)) for _ in range(250)]
    spans = [(key, start, start + rng.randint(-1, 6)) for key, start in starts]
    spans += [
        *spans[:20],
        *[(1, -unbounded, 5), (2, 150, unbounded), (3, -unbounded, unbounded)] * 3,
    ]

    def to_bound(offset):
        return day(offset) if abs(offset) < unbounded else None

    def expected_periods(key):
        key_spans = [
            (start, end) for k, start, end in spans if k == key and start < end
        ]
        segments = pairwise(sorted({bound for span in key_spans for bound in span}))
        concurrency = [
            (a, b, sum(start <= a < end for start, end in key_spans))
            for a, b in segments
        ]
        for meets_threshold, run in groupby(
            concurrency, lambda segment: segment[2] >= at_least
        ):
            (first, *_), (*_, last), counts = zip(*run)
            if meets_threshold:
                overlap_count = sum(
                    start < last and first < end for start, end in key_spans
                )
                yield key, to_bound(first), to_bound(last), max(counts), overlap_count

    rows = [(key, to_bound(start), to_bound(end)) for key, start, end in spans]
    periods = Periods(
        create_df(spark, "key int, a timestamp, b timestamp", rows), "a", "b"
    )
    expected = [period for key in range(31) for period in expected_periods(key)]
    assert_same_rows(merge_periods(periods, ["key"], at_least), expected)


def test_brand_sale_requires_min_concurrent_recent_price_cuts(spark):
    spans = [
        ("A", 0, None),
        ("B", 10, 12),
        ("B", 12, 20),
        ("C", 15, 50),
        ("D", 46, None),
    ]
    rows = [(product, day(start), end and day(end)) for product, start, end in spans]
    rows += [(product, day(0), None) for product in ("other", "unknown")]
    cuts = create_df(
        spark, "parent_asin string, cut_start timestamp, cut_end timestamp", rows
    )
    brand_rows = [*[(product, "Acme") for product in "ABCD"], ("other", "Zenith")]
    brands = create_df(spark, "parent_asin string, product_store string", brand_rows)
    sales = prices.detect_brand_sales(cuts, brands, min_products=2)
    assert collect_rows(sales) == [("Acme", day(10), day(30), 3, 4)]


def test_overlaps_of_any_length_are_joined_and_counted_once(spark, as_if_large):
    rng = random.Random(2)

    def generate_periods(count):
        bounds = [
            [rng.choice([None, *[random_timestamp(rng)] * 7]) for _ in "ab"]
            for _ in range(count)
        ]
        rows = [
            (n, random_key(rng), start, end) for n, (start, end) in enumerate(bounds)
        ]
        return rows + rows[:9]

    def overlaps(a, b):
        start = max(a[2] or datetime.min, b[2] or datetime.min)
        end = min(a[3] or datetime.max, b[3] or datetime.max)
        return a[1] == b[1] and a[1] is not None and start < end

    left_rows = generate_periods(200)
    right_rows = generate_periods(150)
    left = Periods(
        create_df(spark, "a int, key int, a0 timestamp, a1 timestamp", left_rows),
        "a0",
        "a1",
    )
    right = Periods(
        create_df(spark, "b int, key int, b0 timestamp, b1 timestamp", right_rows),
        "b0",
        "b1",
    )
    expected = [
        (a, [(b[0], *b[2:]) for b in right_rows if overlaps(a, b)]) for a in left_rows
    ]

    inner = overlap_join(left, right, ["key"])
    assert "NestedLoop" not in get_query_plan(
        inner
    ) and "Cartesian" not in get_query_plan(inner)
    assert_same_rows(inner, [(*a, *b) for a, matches in expected for b in matches])
    assert_same_rows(
        overlap_join(left, right, ["key"], "left"),
        [(*a, *b) for a, matches in expected for b in matches or [(None,) * 3]],
    )
    overlap_counts = count_overlaps(left, right, ["key"], "overlaps")
    assert_same_rows(overlap_counts, [(*a, len(matches)) for a, matches in expected])


def test_overlap_operators_avoid_pairwise_comparison_on_skewed_key(spark):
    def make_periods(prefix, length):
        bounds = [timestamp_seconds(col("id") + offset) for offset in (0, length)]
        df = (
            spark.range(200_000)
            .select(lit(1), *bounds)
            .toDF("key", f"{prefix}0", f"{prefix}1")
        )
        return Periods(df, f"{prefix}0", f"{prefix}1")

    assert (
        overlap_join(make_periods("a", 1), make_periods("b", 2), ["key"]).count()
        == 399_999
    )
    overlap_counts = count_overlaps(
        make_periods("a", 10**6), make_periods("b", 10**6), ["key"], "overlaps"
    )
    assert overlap_counts.agg(F.sum("overlaps")).first()[0] == 200_000**2


@pytest.fixture
def versions(spark):
    raw_prices = ["8", "8", "6", None, "5", "0", "4", "n/a", "9", "3"]
    updates = [
        (50 - n, day(n), price is None, "A", " acme ", price)
        for n, price in enumerate(raw_prices)
    ]
    updates += [
        updates[2],
        (0, day(0), False, "A", "tied", "99"),
        (1, day(1), False, "new", None, "1"),
    ]
    meta = create_listings_df(
        spark, [{"parent_asin": "A", "price": price} for price in ("10", "1")]
    )
    return prices.build_listing_versions(meta, create_df(spark, UPDATE_SCHEMA, updates))


def test_reviews_join_listing_version_as_of_review_time(spark, versions):
    review_specs = [("A", -1), ("A", 0), ("A", 3.5), ("A", 7), ("new", 0), (None, 0)]
    rows = [
        make_review(n, p, timestamp=to_epoch_millis(day(d).isoformat()))
        for n, (p, d) in enumerate(review_specs)
    ]
    joined = prices.with_listing_as_of(
        reviews(spark, [*rows, make_review(6, timestamp=-1)]), versions
    )
    columns = [
        "listing_state",
        "update_id",
        "valid_to",
        "product_store",
        "price_unavailable",
    ]
    assert collect_rows(joined.orderBy("review_seq").select(columns)) == [
        ("listed", None, day(0), "Unknown Brand", False),
        ("listed", 50, day(1), "Acme", False),
        ("deleted", 47, day(4), None, None),
        ("listed", 43, day(8), "Acme", True),
        *[
            (state, None, None, None, None)
            for state in ("unlisted", "unlisted", "undated")
        ],
    ]


def test_price_cut_requires_previous_price_and_ends_at_next_price_change(versions):
    cuts = [
        (day(0), day(2), 10.0, 8.0),
        (day(2), day(3), 8.0, 6.0),
        (day(9), None, 9.0, 3.0),
    ]
    assert_same_rows(prices.find_price_cuts(versions), [("A", *cut) for cut in cuts])


def test_price_change_effects_count_ratings_within_window_and_price_period(
    spark, versions
):
    ratings = [
        (-3.01, 1),
        (-3, 2),
        (-1, 4),
        (0, 5),
        (1.9, 4),
        (2, 1),
        (3, 5),
        (8.5, 10),
        (12, 5),
    ]
    rows = [("A", day(offset), stars) for offset, stars in ratings] + [
        ("A", None, 1),
        (None, day(0), 1),
    ]
    assert_same_rows(
        compute_price_change_effects(
            create_df(spark, RATING_SCHEMA, rows), versions, days=3
        ),
        [
            ("A", day(0), 10.0, 8.0, 2, 3.0, 2, 4.5, 1.5),
            ("A", day(2), 8.0, 6.0, 2, 4.5, 1, 1.0, -3.5),
            ("A", day(9), 9.0, 3.0, 0, None, 0, None, None),
        ],
    )


def test_only_ratings_given_to_another_known_brand_are_inherited(spark):
    histories = {
        "sold": ["Between", None, "new"],
        "back": ["Other", "OLD "],
        "fresh": ["New"],
        "respelled": [" old"],
        "gone": ["New", "deleted"],
        "nameless": [""],
    }
    updates = [
        (n, day(n), brand == "deleted", product, brand, "1")
        for product, brands in histories.items()
        for n, brand in enumerate(brands)
    ]
    meta = create_listings_df(
        spark, [{"parent_asin": product, "store": "Old"} for product in histories]
    )
    rows = [(product, day(-1), 5) for product in [*histories, "unlisted"]] + [
        ("back", day(0), 1)
    ]
    rows += [("sold", at, 2) for at in (day(1), day(2), None)] + [("sold", day(0), 4)]
    versions = prices.build_listing_versions(
        meta, create_df(spark, UPDATE_SCHEMA, updates)
    )
    assert_same_rows(
        find_products_with_inherited_reviews(
            create_df(spark, RATING_SCHEMA, rows), versions
        ),
        [
            ("sold", "New", 2, 2, 4.5, 3, 2.0, 1.0),
            ("back", "Old", 1, 1, 1.0, 1, 5.0, -2.0),
            ("fresh", "New", 1, 1, 5.0, 0, None, None),
        ],
    )
