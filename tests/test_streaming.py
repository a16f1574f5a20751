"""Streaming jobs produce complete results regardless of arrival order or restarts."""

import json
from datetime import date, datetime, timedelta

import pytest

from tests.builders import (
    AS_OF,
    HOUR_MS,
    MINUTE_MS,
    create_listings_df,
    to_epoch_millis,
    make_review,
    reviews,
)
from tests.compare import assert_same_rows
from tests.streams import FileStreamSource, crash_and_resume
from truestars import cli
from truestars.operators.listings import clean_meta, listed_product_keys
from truestars.operators.products import score_products
from truestars.sources import upserts
from truestars.streaming import alerts, intake, sprees, totals

NOON = datetime(2024, 6, 1, 12)
LABEL_SCHEMA = "review_seq long, label string, annotator string, labeled_at timestamp"


def millis_after_noon(offset_ms):
    return to_epoch_millis(NOON.isoformat()) + offset_ms


def test_each_line_is_loaded_skipped_or_quarantined_once(spark, tmp_path, output):
    inbox = FileStreamSource(
        spark, tmp_path / "in", "line_seq long, category string, raw_line string"
    )
    job = intake.load_reviews(inbox.stream, output)
    valid_line = json.dumps({"rating": "5"})
    inbox.receive((1, "hair", valid_line), (2, "hair", " "))
    job.catch_up()
    # The truncated line is synthetic test data.
    inbox.receive((3, "01", valid_line), (4, "hair", '{"rat'), (5, "", valid_line))
    assert_same_rows(
        crash_and_resume(job).select("line_seq", "category", "user_rating"),
        [(1, "hair", 5.0), (3, "01", 5.0), (5, "", 5.0)],
    )
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert_same_rows(quarantine_df.select("line_seq", "raw_line"), [(4, '{"rat')])
    assert (tmp_path / "out" / "table" / "category=hair").is_dir()


def test_dedup_keeps_earliest_record_when_it_arrives_late(inbox, output):
    job = intake.dedup_reviews(inbox.stream, output)
    inbox.receive(
        make_review(5, "A", None, text=None), make_review(6, "A", "u", text="ok ")
    )
    job.catch_up()
    inbox.receive(
        make_review(1, "B", None, text=""),
        make_review(7, "B", "u", text="ok "),
        make_review(8, text="ok"),
    )
    assert_same_rows(
        crash_and_resume(job),
        [(1, "B", None, "", 2), (6, "A", "u", "ok ", 2), (8, "A", "u", "ok", 1)],
    )


@pytest.mark.parametrize("found_hashes", [0, 100])
def test_large_batches_store_only_deduplicated_records(
    spark, inbox, output, monkeypatch, found_hashes
):
    monkeypatch.setattr(upserts, "_MAX_GIVEN_HASHES", 0)
    monkeypatch.setattr(upserts, "_MAX_FOUND_HASHES", found_hashes)
    job = intake.dedup_reviews(inbox.stream, output)
    for review_seqs in (range(20, 50), range(20)):
        inbox.receive(*[make_review(n, text=f"text {n % 40}") for n in review_seqs])
        deduplicated_df = job.catch_up()
    assert_same_rows(
        deduplicated_df, [(n, "A", "u", f"text {n}", 1 + (n < 10)) for n in range(40)]
    )
    assert (
        upserts.read_upserted(spark, f"{output}/table").columns
        == deduplicated_df.columns
    )


def test_streaming_scores_match_batch_scores(spark, inbox, output):
    catalog = listed_product_keys(create_listings_df(spark, "AB"))
    job = intake.product_scores(inbox.stream, catalog, AS_OF, output)
    rows = [
        make_review(5, "A", text="same"),
        make_review(1, "B", text="same"),
        make_review(2, "B", "v"),
    ]
    inbox.receive(rows[0])
    assert_same_rows(job.catch_up().select("parent_asin"), [("A",)])
    inbox.receive(*rows[1:])
    assert_same_rows(
        crash_and_resume(job), score_products(reviews(spark, rows), catalog, AS_OF)
    )


def test_future_timestamp_does_not_close_daily_windows(inbox, output):
    job = totals.daily_review_counts(inbox.stream, output)
    one_week_later = NOON + timedelta(hours=168)
    inbox.receive(
        make_review(1, timestamp=millis_after_noon(0), received_at=one_week_later),
        make_review(2, timestamp=to_epoch_millis("2090-01-01"), rating=float("nan")),
    )
    job.catch_up()
    inbox.receive(
        make_review(
            3, timestamp=millis_after_noon(-1), received_at=one_week_later, rating=1
        ),
        make_review(4, timestamp=None),
    )
    assert_same_rows(
        crash_and_resume(job),
        [("A", NOON.date(), 2, 1, 2.5), ("A", date(2090, 1, 1), 1, 0, None)],
    )


def test_brand_totals_count_every_row_once(spark, inbox, output):
    meta_df = create_listings_df(
        spark, [{"parent_asin": "A", "store": store} for store in ("acme", "other")]
    )
    job = totals.brand_totals(
        inbox.stream, clean_meta(meta_df, ["product_store"]), output
    )
    inbox.receive(
        make_review(1, received_at=NOON),
        make_review(2, None, rating=None, received_at=NOON),
    )
    job.catch_up()
    inbox.receive(
        make_review(
            3, rating=1, verified_purchase=None, received_at=datetime(2020, 1, 1)
        )
    )
    assert_same_rows(
        crash_and_resume(job),
        [("Acme", 2, 0.5, 2.5, NOON), ("Unknown Brand", 1, 1.0, None, NOON)],
    )


def test_burst_alert_is_retracted_when_enough_verified_users_arrive(inbox, output):
    job = alerts.burst_alerts(inbox.stream, output)
    unverified_reviews = [
        make_review(
            n, user=f"u{n}", timestamp=millis_after_noon(0), verified_purchase=None
        )
        for n in range(5)
    ]
    inbox.receive(
        *unverified_reviews, make_review(9, user="u0", timestamp=millis_after_noon(1))
    )
    window_starts = [NOON - timedelta(hours=hours) for hours in (18, 12, 6, 0)]
    assert_same_rows(job.catch_up(), [("A", start, 5, 5) for start in window_starts])
    inbox.receive(
        *unverified_reviews,
        *[
            make_review(n, user=f"v{n}", timestamp=millis_after_noon(6 * HOUR_MS))
            for n in range(5)
        ],
    )
    assert_same_rows(crash_and_resume(job), [("A", window_starts[0], 5, 5)])


def test_late_review_merges_two_sessions(inbox, output):
    def visit(product, minute, extra_ms=0):
        return make_review(
            0, product, timestamp=millis_after_noon(minute * MINUTE_MS + extra_ms)
        )

    def make_session_row(start_minute, end_minute, review_count, product_count):
        return (
            "u",
            NOON + timedelta(minutes=start_minute),
            NOON + timedelta(minutes=end_minute),
            review_count,
            product_count,
        )

    job = sprees.reviewer_sprees(inbox.stream, output)
    inbox.receive(
        *map(visit, "ABCABC", [0, 1, 10, 70, 71, 72]), visit("Z", 102, extra_ms=1)
    )
    assert_same_rows(
        job.catch_up(), [make_session_row(0, 10, 3, 3), make_session_row(70, 72, 3, 3)]
    )
    inbox.receive(visit("D", 40), visit("A", -5))
    assert_same_rows(crash_and_resume(job), [make_session_row(-5, 72, 8, 4)])


def test_labels_join_reviews_in_either_arrival_order(spark, inbox, tmp_path, output):
    # This week spans a DST transition in the session time zone, which must not change the join window's length.
    received_at = datetime(2024, 3, 8)
    deadline = received_at + timedelta(hours=168)
    label_source = FileStreamSource(spark, tmp_path / "labels", LABEL_SCHEMA)
    job = alerts.label_mismatches(inbox.stream, label_source.stream, output)
    inbox.receive(make_review(1, rating=1, received_at=received_at))
    label_source.receive((2, " Negative ", "a", received_at))
    assert job.catch_up().isEmpty()

    inbox.receive(make_review(2, rating=5, received_at=received_at))
    label_source.receive(
        (2, "negative", "b", received_at),
        (1, "positive", "a", deadline),
        (1, "positive", "a", deadline + timedelta(seconds=1)),
        (1, "negative", "a", received_at),
    )
    assert_same_rows(
        crash_and_resume(job),
        [(1, "positive", deadline, "A", 1.0), (2, "negative", received_at, "A", 5.0)],
    )


@pytest.mark.parametrize(
    "order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)], ids=["sorted", "reversed", "shuffled"]
)
def test_late_arriving_labels_are_not_dropped(spark, inbox, tmp_path, output, order):
    label_source = FileStreamSource(spark, tmp_path / "labels", LABEL_SCHEMA)
    days = [datetime(1969, 6, 1) + timedelta(days=11 * n) for n in range(60)]
    label_rows = [
        (n, "negative", "a", day + timedelta(days=6)) for n, day in enumerate(days)
    ]
    for review_batch, label_batch in enumerate(order):
        inbox.receive(
            *[
                make_review(n, received_at=days[n])
                for n in range(20 * review_batch, 20 * review_batch + 20)
            ]
        )
        label_source.receive(
            *label_rows[20 * label_batch : 20 * label_batch + 20], label_rows[0]
        )
        mismatches_df = alerts.label_mismatches(
            inbox.stream, label_source.stream, output
        ).catch_up()
    assert_same_rows(
        mismatches_df,
        [(n, label, labeled_at, "A", 4.0) for n, label, _, labeled_at in label_rows],
    )


def test_new_review_extends_multi_month_session(inbox, output):
    job = sprees.reviewer_sprees(inbox.stream, output, max_gap_minutes=24 * 60)
    daily_reviews = [
        make_review(n, f"P{n % 7}", timestamp=millis_after_noon(n * 24 * HOUR_MS))
        for n in range(121)
    ]
    inbox.receive(*daily_reviews[:-1])
    job.catch_up()
    inbox.receive(daily_reviews[-1])
    assert_same_rows(job.catch_up(), [("u", NOON, NOON + timedelta(days=120), 121, 7)])


EXPORTS = {
    "load": ("category, user_rating", [("01", 5.0)] * 6),
    "dedup": ("review_seq, copies", [(n, 3) for n in range(6)]),
    "scores": ("parent_asin, review_count, unique_users", [("A", 6, 6)]),
    "daily-counts": ("parent_asin, review_count", [(product, 6) for product in "ABC"]),
    "brand-totals": ("*", [("Unknown Brand", 18, 0.0, 4.0, NOON)]),
    "burst-alerts": (
        "parent_asin, unverified_users",
        [(product, 6) for product in "ABC" * 4],
    ),
    "sprees": ("user_id, product_count", [(f"u{n}", 3) for n in range(6)]),
    "label-mismatches": ("*", [(1, "negative", NOON, "A", 4.0)]),
    "hourly-intake": ("review_count, late_count", [(18, 0)]),
    "rating-alarms": ("parent_asin, direction", []),
}


@pytest.mark.parametrize("job", EXPORTS)
def test_cli_exports_each_streaming_job_output(spark, tmp_path, output, job):
    if job == "load":
        inbox = FileStreamSource(
            spark, tmp_path / "in", "category string, raw_line string"
        )
        rows = [("01", json.dumps({"rating": 5}))] * 6
    else:
        inbox = FileStreamSource(spark, tmp_path / "in")
        common_fields = {
            "text": "same",
            "verified_purchase": False,
            "received_at": NOON,
        }
        rows = [
            make_review(n, "ABC"[n // 6], f"u{n % 6}", **common_fields)
            for n in range(18)
        ]
    inbox.receive(*rows[4:])
    inbox.receive(*rows[:4])
    label_source = FileStreamSource(spark, tmp_path / "labels", LABEL_SCHEMA)
    label_source.receive((1, "negative", "a", NOON))
    create_listings_df(spark, "ABC").write.parquet(f"{tmp_path}/meta")

    input_args = [
        f"--input={inbox.path}",
        f"--labels={label_source.path}",
        f"--meta={tmp_path}/meta",
    ]
    options = [f"--output={output}", "--files-per-batch=1", "--finish"]
    assert cli.main(["stream", job, *input_args, *options]) == 0
    assert cli.main(["export", job, f"--input={output}", f"--output={tmp_path}"]) == 0
    columns, expected = EXPORTS[job]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/{job}").select(columns.split(", ")), expected
    )
