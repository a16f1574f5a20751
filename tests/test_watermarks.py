"""Test hourly and daily watermarked streams for bounded state, no data loss and crash recovery."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, date_from_unix_date, expr

from tests.builders import to_epoch_millis, make_review, reviews, create_df
from tests.compare import assert_same_rows, collect_rows
from tests.streams import crash_and_resume, count_state_rows
from truestars import cli
from truestars.streaming import tuning
from truestars.streaming.drift import DriftRules, rating_alarms
from truestars.streaming.hourly import hourly_intake

# The session time zone has a DST transition in the following week; hourly windows must be unaffected.
START = datetime(2024, 3, 8)


def hours_after_start(hours):
    return START + timedelta(hours=hours)


def make_review_at(seq, hours, extra_ms=0, **fields):
    return make_review(
        seq,
        timestamp=to_epoch_millis(hours_after_start(hours).isoformat()) + extra_ms,
        **fields,
    )


@pytest.mark.parametrize("idle_batches", ["true", "false"])
def test_closed_windows_are_final_and_late_rows_are_retained(
    spark, inbox, output, configure, idle_batches
):
    configure("spark.sql.streaming.noDataMicroBatches.enabled", idle_batches)
    job = hourly_intake(inbox.stream, output)
    inbox.receive(
        make_review_at(1, 0),
        make_review_at(2, 170, -1),
        make_review_at(3, 10**5),
        make_review(4, timestamp=None),
    )
    job.catch_up()
    inbox.receive(
        make_review_at(5, 1, -1),
        make_review_at(6, 1, rating=None),
        make_review_at(7, -9),
        make_review_at(8, 400),
    )
    crash_and_resume(job)
    inbox.receive(
        make_review_at(9, 1),
        make_review_at(10, 232),
        make_review_at(11, 400, rating=1.0),
    )

    assert_same_rows(
        job.finish(),
        [
            (hours_after_start(-9), 0, None, 1),
            (hours_after_start(0), 1, 4.0, 1),
            (hours_after_start(1), 1, None, 1),
            (hours_after_start(169), 1, 4.0, 0),
            (hours_after_start(232), 1, 4.0, 0),
            (hours_after_start(400), 2, 2.5, 0),
        ],
    )
    for name, expected_seqs in (("late", [5, 7, 9]), ("quarantine", [3, 4])):
        side_output = spark.read.parquet(f"{output}/{name}")
        assert_same_rows(side_output.select("review_seq"), list(zip(expected_seqs)))
    ledger = spark.read.parquet(f"{output}/ledger")
    assert collect_rows(ledger.groupBy().sum("counted", "late", "unusable")) == [
        (6, 3, 2)
    ]


def test_state_is_kept_only_for_open_windows(inbox, output):
    job = hourly_intake(inbox.stream, output)
    inbox.receive(*[make_review_at(n, n) for n in range(2000)])
    assert count_state_rows(job) == 169
    assert job.result().count() == 2000 - 169


def test_replay_predicts_late_rows_and_restatement_includes_them(spark, inbox, output):
    rng = random.Random(7)
    stars = [None, float("nan"), 1.0, 2.0, 5.0]
    hours = [n // 100 * 20 + rng.randrange(-30, 20) for n in range(300)]
    rows = [
        make_review_at(n, h, rng.randrange(2), rating=rng.choice(stars))
        for n, h in enumerate(hours)
    ]
    job = hourly_intake(inbox.stream, output, close_after_hours=12)
    for start in (0, 100, 200):
        inbox.receive(*rows[start : start + 100])
        job.catch_up()
    published = collect_rows(job.finish())

    counted, late = (sum(row[column] for row in published) for column in (1, 3))
    incomplete = sum(
        count > 0 and late_count > 0 for _, count, _, late_count in published
    )
    unpublished = sum(count == 0 for _, count, _, _ in published)
    assert incomplete and unpublished
    replay = tuning.closing_delay_tradeoff(
        reviews(spark, rows), [12, 99], expr("review_seq div 100")
    )
    assert_same_rows(
        replay,
        [
            (12, counted, late, late / 300, len(published), incomplete, unpublished),
            (99, 300, 0, 0.0, len(published), 0, 0),
        ],
    )

    def expected_hourly_stats(start):
        ratings = [
            row["rating"]
            for row, h in zip(rows, hours)
            if hours_after_start(h) == start
        ]
        valid = [rating for rating in ratings if rating in (1, 2, 5)]
        return len(ratings), sum(valid) / len(valid) if valid else None

    assert (
        cli.main(["export", "restated-hours", "--input", output, "--output", output])
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/restated-hours"),
        [
            (start, *expected_hourly_stats(start), count, mean)
            for start, count, mean, _ in published
        ],
    )


def reference_cusum_alarms(rows, slack=0.5, threshold=5):
    daily_ratings = defaultdict(lambda: defaultdict(list))
    for row in rows:
        if row["parent_asin"] is not None and 1 <= (row["rating"] or 0) <= 5:
            daily_ratings[row["parent_asin"]][row["received_at"].date()].append(
                row["rating"]
            )
    for product, by_day in daily_ratings.items():
        history, up, down = [], 0.0, 0.0
        for day, ratings in sorted(by_day.items()):
            if len(history) >= 10:
                baseline = sum(history) / len(history)
                up = max(0.0, up + sum(ratings) - len(ratings) * (baseline + slack))
                down = max(0.0, down - sum(ratings) + len(ratings) * (baseline - slack))
                if round(max(up, down), 9) > threshold:
                    direction = "up" if up > down else "down"
                    yield product, day, direction, len(ratings), baseline, max(up, down)
                    up = down = 0.0
            history += ratings


def generate_drifting_reviews():
    rng, rows = random.Random(6), []
    for n in range(1500):
        regime_ratings = [1.0, 2.0] if n // 250 % 2 else [4.5, 5.0]
        rating = rng.choice([None, float("nan"), 10.0, 3.0, *regime_ratings * 4])
        product = rng.choice([None, "", "hot", "hot", "hot", f"P{n % 9}"])
        arrival = datetime(1969, 12, 1) + timedelta(hours=n)
        rows.append(make_review(n, product, rating=rating, received_at=arrival))
    return rows


def test_replay_alarms_match_reference_for_each_config(spark, as_if_large, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = generate_drifting_reviews()
    grid = [(0.5, 5.0), (0.0, 1.0), (1.5, 20.0)]
    daily_ratings = tuning.daily_ratings(
        reviews(spark, rows).repartition(5), DriftRules()
    )
    alarms = tuning.replay_alarms(
        daily_ratings, [DriftRules(*params) for params in grid]
    )
    assert_same_rows(
        alarms.withColumn("day", date_from_unix_date(col("day").cast("int"))),
        [
            (*params, *alarm)
            for params in grid
            for alarm in reference_cusum_alarms(rows, *params)
        ],
    )


def test_backtest_scores_alarms_against_verdicts_and_includes_configs_without_alarms(
    spark,
):
    history = [*[(0, 5.0)] * 10, (1, 1.0), (1, 1.0)]
    rows = [
        make_review(
            100 * product_index + n,
            product,
            rating=stars,
            received_at=hours_after_start(24 * day),
        )
        for product_index, product in enumerate("ABC")
        for n, (day, stars) in enumerate(history)
    ]
    verdict_rows = [
        (0, True),
        (10, True),
        (11, False),
        (100, True),
        (110, False),
        (210, None),
    ]
    verdicts = create_df(spark, "review_seq long, is_abusive boolean", verdict_rows)
    assert_same_rows(
        tuning.alarm_backtest(reviews(spark, rows), verdicts, [0.5], [5, 7]),
        [(0.5, 5.0, 3, 3, 2, 1, 0.5, 1 / 3), (0.5, 7.0, 0, 0, 0, 0, None, 0.0)],
    )


def test_alarms_are_independent_of_batching_and_restarts(inbox, output):
    rng = random.Random(6)
    rows = generate_drifting_reviews()
    job = rating_alarms(inbox.stream, output)
    inbox.receive(*rows[:270])
    job.catch_up()
    inbox.receive(*rng.sample(rows[270:1010], 740))
    crash_and_resume(job)
    inbox.receive(*rows[1010:])
    assert count_state_rows(job) == 11
    expected = list(reference_cusum_alarms(rows))
    assert {direction for _, _, direction, *_ in expected} == {"up", "down"}
    assert_same_rows(job.finish(), expected)


def test_products_sharing_a_state_row_are_tracked_independently(inbox, output):
    rows = generate_drifting_reviews()
    job = rating_alarms(inbox.stream, output, groups=2)
    inbox.receive(*rows[:780])
    assert count_state_rows(job) == 2
    open_day = rows[779]["received_at"].date()
    assert_same_rows(
        job.result(),
        [alarm for alarm in reference_cusum_alarms(rows) if alarm[1] < open_day],
    )
    inbox.receive(*rows[780:])
    assert_same_rows(job.finish(), list(reference_cusum_alarms(rows)))


def test_day_is_evaluated_after_watermark_passes_and_late_ratings_are_retained(
    inbox, output
):
    def make_daily_reviews(count, stars, day, product="A"):
        return [
            make_review(
                0, product, rating=stars, received_at=hours_after_start(24 * day)
            )
        ] * count

    job = rating_alarms(inbox.stream, output)
    inbox.receive(*make_daily_reviews(10, 5.0, 0), *make_daily_reviews(2, 1.0, 1))
    assert job.catch_up().isEmpty()
    inbox.receive(*make_daily_reviews(1, 3.0, 2, "B"))
    first_alarm = ("A", hours_after_start(24).date(), "down", 2, 5.0, 7.0)
    assert_same_rows(job.catch_up(), [first_alarm])
    inbox.receive(*make_daily_reviews(28, 1.0, 0), *make_daily_reviews(3, 5.0, 3))
    assert_same_rows(
        job.finish(),
        [first_alarm, ("A", hours_after_start(72).date(), "up", 3, 2.0, 7.5)],
    )
