"""Test that burst alerts are exact regardless of arrival order and persist one row per review."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from tests.builders import HOUR_MS, make_review
from tests.compare import assert_same_rows
from tests.streams import count_state_rows
from truestars.streaming import alerts


def reference_alerts(rows):
    users = defaultdict(set)
    unverified_users = defaultdict(set)
    for row in rows:
        for window_offset in range(4):
            start_hour = (row["timestamp"] // (6 * HOUR_MS) - window_offset) * 6
            window = row["parent_asin"], datetime(1970, 1, 1) + timedelta(
                hours=start_hour
            )
            users[window].add(row["user_id"])
            if not row["verified_purchase"]:
                unverified_users[window].add(row["user_id"])
    counts = [
        (*window, len(users[window]), len(unverified_users[window])) for window in users
    ]
    return [row for row in counts if row[3] >= 5 and 2 * row[3] > row[2]]


def test_reviews_are_stored_once_and_counted_across_period_boundaries(
    spark, inbox, output, as_if_large
):
    rng = random.Random(2)
    boundary_hour = 150 * alerts._STEPS_PER_PERIOD * 6
    hours = [*range(20), *range(boundary_hour - 30, boundary_hour + 30)]
    rows = [
        make_review(
            n,
            rng.choice("AAAB"),
            f"u{rng.randrange(90)}",
            timestamp=rng.choice(hours) * HOUR_MS,
            verified_purchase=rng.choice([True, True, True, False, None]),
        )
        for n in range(400)
    ]
    job = alerts.burst_alerts(inbox.stream, output)
    inbox.receive(*[row for row in rows if row["timestamp"] >= boundary_hour * HOUR_MS])
    assert count_state_rows(job) == 0
    inbox.receive(*[row for row in rows if row["timestamp"] < boundary_hour * HOUR_MS])
    assert len(reference_alerts(rows)) > 5
    assert_same_rows(job.catch_up(), reference_alerts(rows))
    assert spark.read.parquet(f"{output}/visits").count() == len(rows)
