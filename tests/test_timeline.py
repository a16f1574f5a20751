"""Test timeline and reviewer insights on cases small enough to verify by hand."""

from datetime import date, datetime

from tests.builders import (
    DAY_MS,
    HOUR_MS,
    to_epoch_millis,
    make_review,
    reviews,
    create_df,
)
from tests.compare import assert_same_rows
from truestars.graph.links import ReviewGraph
from truestars.insights import reviewers, timeline
from truestars.operators.reviews import cast_reviews

JUNE = to_epoch_millis("2024-06-01")


def create_typed_reviews_df(spark, rows):
    return cast_reviews(reviews(spark, rows))


def test_burst_requires_five_reviews_and_over_three_times_baseline(spark):
    def make_daily_reviews(product, days_before, count):
        return [make_review(0, product, timestamp=JUNE - days_before * DAY_MS)] * count

    def make_baseline_reviews(product):
        return [
            row
            for days_before in range(2, 29, 2)
            for row in make_daily_reviews(product, days_before, 4)
        ]

    rows = (
        make_baseline_reviews("exactly")
        + make_daily_reviews("exactly", 0, 6)
        + make_daily_reviews("four", 0, 4)
    )
    rows += (
        make_baseline_reviews("over")
        + make_daily_reviews("over", 29, 4)
        + make_daily_reviews("over", 0, 6)
    )
    rows.append(
        make_review(
            0, "over", None, timestamp=JUNE + DAY_MS - 1, verified_purchase=None
        )
    )
    bursts = timeline.daily_bursts(create_typed_reviews_df(spark, rows))
    assert_same_rows(bursts, [("over", date(2024, 6, 1), 7, 2.0, 1, 1)])


def test_peak_window_is_end_exclusive_and_breaks_ties_by_earliest_start(spark):
    week_ms = 168 * HOUR_MS
    offsets = {"A": [0, week_ms], "B": [-week_ms, 0, 0, week_ms - 1]}
    rows = [
        make_review(0, product, timestamp=JUNE + offset)
        for product in offsets
        for offset in offsets[product]
    ]
    peaks = timeline.find_peak_windows(
        create_typed_reviews_df(spark, [*rows, make_review(0, timestamp=None)])
    )
    start = datetime(2024, 6, 1)
    assert_same_rows(peaks, [("A", 2, start, 1, 0.5), ("B", 4, start, 3, 0.75)])


def test_rating_shift_requires_one_star_change_and_five_ratings(spark):
    months = {
        "2024-01-31": [5] * 5,
        "2024-02-01": [4] * 5 + [None],
        "2024-04-01": [1] * 4,
    }
    rows = [
        make_review(0, rating=r, timestamp=to_epoch_millis(day))
        for day in months
        for r in months[day]
    ]
    assert_same_rows(
        timeline.detect_monthly_rating_shifts(create_typed_reviews_df(spark, rows)),
        [
            ("A", date(2024, 1, 1), 5, 5.0, 0, None, False),
            ("A", date(2024, 2, 1), 5, 4.0, 5, 5.0, True),
            ("A", date(2024, 4, 1), 4, 1.0, 10, 4.5, False),
        ],
    )


def test_drilldown_orders_by_timestamp_then_sequence_with_nulls_last(spark):
    review_specs = [
        (1, 3, None),
        (2, None, JUNE + 2000),
        (3, 2, JUNE + 2000),
        (4, 5, JUNE),
    ]
    rows = [
        make_review(seq, rating=rating, timestamp=at)
        for seq, rating, at in review_specs
    ] + [make_review(5, "B")]
    schema = "parent_asin string, confidence_score double, reliability_score double"
    drilldown = timeline.build_review_drilldown(
        create_typed_reviews_df(spark, rows),
        create_df(spark, schema, [("A", 4.0, 2.0)]),
    )
    assert_same_rows(
        drilldown.drop(
            "parent_asin", "date_reviewed", "user_rating", "confidence_score"
        ),
        [
            (4, 1, None, None, 2.0),
            (2, 2, 5.0, 2, 2.0),
            (3, 3, 5.0, 0, 2.0),
            (1, 4, 3.5, None, 2.0),
        ],
    )


def test_reviewer_deviation_baseline_excludes_own_ratings(spark):
    rows = [
        make_review(1, "A", "u", rating=5, helpful_vote=3),
        make_review(2, "A", "u", rating=3, verified_purchase=None),
        make_review(3, "B", "u", rating=1, timestamp=None, helpful_vote=None),
        make_review(4, "A", "v", rating=2, timestamp=None),
        make_review(5, "A", None, rating=1),
        make_review(6, "C", "u", text="text 1"),
    ]
    assert_same_rows(
        reviewers.build_reviewer_profiles(reviews(spark, rows)),
        [("u", 3, 2, 2 / 3, 3, 3.0, 2, 2.5), ("v", 1, 1, 1.0, 0, 2.0, 0, 1.0)],
    )


def test_experience_counts_each_reviewer_and_product_once(spark):
    pairs = [("A", "u"), ("A", "u"), ("B", "u"), ("C", "u"), ("A", "v"), ("A", None)]
    graph = ReviewGraph.of_reviews(
        reviews(spark, [make_review(0, *pair) for pair in pairs])
    )
    assert_same_rows(
        reviewers.summarize_reviewer_experience(graph),
        [("A", 2, 2.0, 0.5), ("B", 1, 3.0, 0.0), ("C", 1, 3.0, 0.0)],
    )


def test_inflation_requires_one_star_gap_and_three_reviews_per_group(spark):
    rating_groups = {
        "A": ([3, 3, 4], [4, 4, 5]),
        "B": ([1, 1], [5, 5, 5]),
        "C": ([4], [None]),
    }
    rows = [
        make_review(0, product, rating=rating, verified_purchase=verified)
        for product in rating_groups
        for verified, ratings in zip((True, None), rating_groups[product])
        for rating in ratings
    ]
    assert_same_rows(
        reviewers.compute_verified_rating_gap(create_typed_reviews_df(spark, rows)),
        [("A", 3, 3, 10 / 3, 13 / 3, True), ("B", 2, 3, 1.0, 5.0, False)],
    )
