"""Tests that batch jobs write the expected tables and can be rerun or resumed after a failure."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import flatten, lit, unix_micros

from tests.builders import (
    AS_OF,
    create_listings_df,
    to_epoch_millis,
    make_review,
    reviews,
    create_df,
    write_jsonl,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    collect_rows,
)
from truestars import cli
from truestars.columns import MissingColumnsError
from truestars.insights.dashboard import aggregate_brand_confidence
from truestars.jobs import batch, incremental, product_totals
from truestars.jobs.categories import score_categories
from truestars.jobs.history import backfill_scores
from truestars.jobs.intake import validate_reviews
from truestars.jobs.listing_feed import ProductTable
from truestars.jobs.product_totals import MICROS, ProductTotals
from truestars.jobs.publishing import read_overview
from truestars.operators.features import product_features
from truestars.operators.listings import listed_product_keys
from truestars.operators.products import SCORED_COLUMNS, score_products
from truestars.operators.reviews import cast_reviews
from truestars.plans.statements import statement
from truestars.rules import DEFAULT_RULES
from truestars.sources import upserts
from truestars.sources.tables import read_table
from truestars.sources.upserts import BucketedTable

# Deliberately malformed JSON (synthetic test data).
TRUNCATED_LINE = '{"parent_asin": "A", "te'


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


def stop(*_):
    raise SimulatedCrash


def make_dump_record(product, user="u", text="same"):
    return {
        "parent_asin": product,
        "user_id": user,
        "text": text,
        "images": [{"url": "a"}],
    }


def get_parquet_mtimes(directory: Path):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_skewed_product_yields_one_scored_row_and_keeps_all_reviews(spark, tmp_path):
    lines = [make_dump_record("A", f"u{n}") for n in range(25_000)] + [
        make_dump_record("B", user) for user in "xyz"
    ]
    review_file = write_jsonl(tmp_path / "reviews.jsonl.gz", lines)
    meta_file = write_jsonl(
        tmp_path / "meta.jsonl.gz", [{"parent_asin": key} for key in "AB"]
    )
    batch.score_dumps(spark, review_file, meta_file, f"{tmp_path}/out", AS_OF)
    brands_df = aggregate_brand_confidence(spark.read.parquet(f"{tmp_path}/out/scored"))
    assert collect_rows(brands_df.select("product_count", "review_count")) == [
        (2, 25_003)
    ]
    pages_df = spark.read.parquet(f"{tmp_path}/out/scored_reviews").orderBy(
        "parent_asin", "page_no"
    )
    users = [
        user for (page,) in collect_rows(pages_df.select("user_id")) for user in page
    ]
    assert users == [record["user_id"] for record in lines]


def test_ingested_dumps_feed_named_queries_and_dashboard(spark, tmp_path):
    fields = {
        "rating": 2,
        "title": "Headline",
        "text": "a bad and dull thing",
        "helpful_vote": "0",
    }
    lines = [
        make_dump_record("A") | fields,
        TRUNCATED_LINE,
        make_dump_record("B") | fields,
        make_dump_record("B", "v", "") | {"rating": 5},
    ]
    categories = zip("ABB", ["Hair", "Bath", "Ignored"])
    meta = [
        {"parent_asin": key, "store": "acme", "main_category": name}
        for key, name in categories
    ]
    dump_args = [
        f"--reviews={write_jsonl(tmp_path / 'reviews.jsonl.gz', lines)}",
        f"--meta={write_jsonl(tmp_path / 'meta.jsonl.gz', meta)}",
    ]
    assert (
        cli.main(
            ["ingest", *dump_args, "--image-objects", f"--output={tmp_path}/tables"]
        )
        == 0
    )
    first_review_df = read_table(spark, f"{tmp_path}/tables", "reviews").filter(
        "review_seq = 1"
    )
    assert collect_rows(first_review_df.select("title", "images_link")) == [
        ("Headline", ('{"url":"a"}',))
    ]

    def run_query(name):
        assert (
            cli.main(
                ["query", name, f"--tables={tmp_path}/tables", f"--output={tmp_path}"]
            )
            == 0
        )
        return spark.read.parquet(f"{tmp_path}/{name}")

    scores_df = run_query("product_scores").select("parent_asin", "confidence_score")
    assert_same_rows(scores_df, [("A", 1.0), ("B", 4.0)])
    nonempty_df = run_query("score_histogram").filter(
        "product_count > 0 AND score_name LIKE 'conf%'"
    )
    assert_same_rows(
        nonempty_df.select("main_category", "bucket_no"), [("Hair", 2), ("Bath", 8)]
    )
    assert (1, "headline", fields["text"]) in collect_rows(
        run_query("normalize_review_text")
    )
    assert run_query("merge_reviews_meta").count() == 5

    create_df(spark, "word string, polarity int", [("bad", -2)]).write.parquet(
        f"{tmp_path}/words"
    )
    dashboard_dir = f"{tmp_path}/board"
    assert (
        cli.main(
            [
                "dashboard",
                *dump_args,
                f"--lexicon={tmp_path}/words",
                f"--output={dashboard_dir}",
            ]
        )
        == 0
    )
    expected = (
        "Acme",
        "Bath",
        2,
        2,
        2.5,
        0.625,
        1.0,
        0.5,
        1.0,
        2.5 / 3,
        [fields["text"]],
    )
    assert_same_rows(read_overview(spark, dashboard_dir), [expected])


def test_batch_job_resumes_only_when_inputs_are_unchanged(spark, tmp_path, monkeypatch):
    review_file = write_jsonl(
        tmp_path / "reviews.jsonl.gz",
        [make_dump_record("A"), "", make_dump_record("B")],
    )
    meta_file = write_jsonl(
        tmp_path / "meta.jsonl.gz", [{"parent_asin": key} for key in "AB"]
    )

    def run_job():
        batch.score_dumps(spark, review_file, meta_file, f"{tmp_path}/out", AS_OF)
        pages_df = spark.read.parquet(f"{tmp_path}/out/scored_reviews")
        return collect_rows(
            pages_df.select("parent_asin", "review_text", flatten("images_link"))
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(batch, "score_product_tables", stop)
        run_job()
    mtimes_before = get_parquet_mtimes(tmp_path / "out" / "cleaned")
    assert run_job() == [("A", ("same",), ('{"url":"a"}',))]
    assert get_parquet_mtimes(tmp_path / "out" / "cleaned") == mtimes_before

    write_jsonl(Path(review_file), [make_dump_record("B", text="changed")])
    assert run_job() == [("B", ("changed",), ('{"url":"a"}',))]


def test_reading_scored_tables_from_different_runs_raises(spark, tmp_path, monkeypatch):
    dump_path = write_jsonl(tmp_path / "lines.jsonl", [make_dump_record("A")])
    out = tmp_path / "out"
    batch.score_dumps(spark, dump_path, dump_path, str(out), AS_OF)
    assert batch.read_product_tables(spark, f"{out}/scored").pages.count() == 1
    monkeypatch.setattr(batch.files, "touch", stop)
    with pytest.raises(SimulatedCrash):
        batch.score_cleaned_table(spark, f"{out}/cleaned", f"{out}/scored", AS_OF)
    with pytest.raises(FileNotFoundError, match="has not finished"):
        batch.read_product_tables(spark, f"{out}/scored")


@pytest.mark.parametrize(
    "lines, message",
    [
        (
            [make_dump_record("A"), TRUNCATED_LINE],
            "1 malformed line(s); the first is line 2 of reviews.jsonl.gz",
        ),
        ([{"user_id": "u"}], "the review dump lacks required columns: parent_asin"),
    ],
)
def test_cli_reports_invalid_input(spark, tmp_path, capsys, lines, message):
    review_file = write_jsonl(tmp_path / "reviews.jsonl.gz", lines)
    meta_file = write_jsonl(tmp_path / "meta.jsonl.gz", [{"parent_asin": "A"}])
    output = tmp_path / "out"
    exit_code = cli.main(
        ["score", "--reviews", review_file, "--meta", meta_file, f"--output={output}"]
    )
    assert exit_code == 1
    assert message in capsys.readouterr().err
    assert not output.exists()


def test_cli_runs_named_query(spark, odd_tables, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "product_time_features: " in capsys.readouterr().out
    options = [
        f"--tables={odd_tables}",
        f"--output={tmp_path}/out",
        "--as-of=2025-01-01T02:00+02:00",
    ]
    assert cli.main(["query", "product_time_features", *options]) == 0
    output_df = spark.read.parquet(f"{tmp_path}/out/product_time_features")
    assert_matches_sql(output_df, statement("product_time_features"), odd_tables)


def test_cli_subcommands_write_output_tables(spark, odd_tables, tmp_path):
    dump_dir = tmp_path / "dumps"
    out = tmp_path / "out"
    dump_path = write_jsonl(
        dump_dir / "category=hair" / "lines.jsonl", [make_dump_record("A")]
    )
    delivery_args = [f"--delivery={odd_tables}/reviews.parquet", "--name=first"]
    commands = {
        "table": ["load", "reviews", f"--input={dump_path}"],
        "scored/category=hair": [
            "score-categories",
            f"--reviews={dump_dir}",
            f"--meta={dump_dir}",
        ],
        "scored": ["rescore", f"--cleaned={odd_tables}/review_bundles.parquet"],
        "scores": [
            "refresh",
            *delivery_args,
            f"--meta={odd_tables}/product_meta.parquet",
        ],
    }
    for table_path, command in commands.items():
        assert cli.main([*command, f"--output={out / command[0]}"]) == 0
        assert (
            "parent_asin"
            in spark.read.parquet(f"{out / command[0]}/{table_path}").first()
        )


def test_category_partitions_can_be_reprocessed_independently(spark, tmp_path):
    def write_dump(kind, category, lines):
        write_jsonl(
            tmp_path / kind / f"category={category}" / f"{kind}.jsonl.gz", lines
        )

    def run_job(*categories):
        directories = [f"{tmp_path}/{name}" for name in ("reviews", "meta", "out")]
        scored_df = score_categories(spark, *directories, AS_OF, categories)
        return scored_df.select("category", "parent_asin", "review_count")

    for category in ("007", "pet care"):
        write_dump(
            "reviews",
            category,
            [
                make_dump_record("A"),
                make_dump_record("A"),
                make_dump_record("B", "v"),
                TRUNCATED_LINE,
            ],
        )
    write_dump("meta", "007", [{"parent_asin": "A"}])
    write_dump("meta", "pet care", [{"parent_asin": "A"}, {"parent_asin": "B"}])
    pet_care_rows = [("pet care", "A", 1), ("pet care", "B", 1)]
    assert_same_rows(run_job(), [("007", "A", 1), *pet_care_rows])

    mtimes_before = get_parquet_mtimes(
        tmp_path / "out" / "scored" / "category=pet care"
    )
    write_dump("reviews", "007", [make_dump_record("B")])
    assert_same_rows(run_job("007"), pet_care_rows)
    assert (
        get_parquet_mtimes(tmp_path / "out" / "scored" / "category=pet care")
        == mtimes_before
        != {}
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert_same_rows(quarantine_df.select("category", "line_no"), [("pet care", 4)])


def test_backfill_overwrites_only_requested_date_partition(spark, tmp_path):
    rows = [
        make_review(1, received_at=datetime(2023, 1, 1)),
        make_review(2, received_at=datetime(2023, 6, 1)),
    ]
    catalog = listed_product_keys(create_listings_df(spark, "A"))
    dates = [date(2023, 1, 1), date(2024, 1, 1)]
    backfill_scores(reviews(spark, rows), catalog, dates, str(tmp_path))
    mtimes_before = get_parquet_mtimes(tmp_path / "as_of_date=2024-01-01")

    history_df = backfill_scores(
        reviews(spark, rows[1:]), catalog, dates[:1], str(tmp_path)
    )
    actual = history_df.select("as_of_date", "review_count", "previous_confidence")
    assert_same_rows(actual, [(dates[1], 2, None)])
    assert get_parquet_mtimes(tmp_path / "as_of_date=2024-01-01") == mtimes_before


def test_validation_splits_rows_into_passed_and_quarantined(spark, tmp_path):
    reviews_df = reviews(
        spark, [make_review(1), make_review(2, "B", "", rating=float("nan"))]
    )
    meta_df = create_listings_df(spark, "AA")
    quarantine_df = validate_reviews(reviews_df, meta_df, str(tmp_path)).select(
        "review_seq", "broken_rules"
    )
    assert_same_rows(
        quarantine_df, [(2, ["unknown_product", "missing_user", "bad_rating"])]
    )
    valid_df = spark.read.parquet(f"{tmp_path}/reviews/outcome=passed")
    assert_same_rows(valid_df.drop("broken_rules"), reviews_df.filter("review_seq = 1"))
    counts = dict(collect_rows(spark.read.parquet(f"{tmp_path}/rule_counts")))
    assert (len(counts), counts["bad_rating"], counts["bad_time"]) == (7, 1, 0)
    with pytest.raises(MissingColumnsError, match="rating, text"):
        validate_reviews(reviews_df.drop("text", "rating"), meta_df, str(tmp_path))


def test_score_store_deduplicates_recovers_and_rescores_over_time(
    spark, tmp_path, monkeypatch
):
    recent_ms = to_epoch_millis("2024-12-01")
    first = [
        make_review(5, "A", None, text=None),
        make_review(6, "B"),
        make_review(7, "C", timestamp=recent_ms),
    ]
    second = [
        make_review(1, "B", None, text=""),
        make_review(9, "C", text="text 6"),
        first[1],
    ]
    third = [make_review(8, "B", "v")]
    catalog = listed_product_keys(create_listings_df(spark, "ABC"))

    def open_store(as_of=AS_OF):
        return incremental.ScoreStore(str(tmp_path), catalog, as_of)

    assert open_store().apply("2023/first_half", reviews(spark, first))
    scores_before = collect_rows(open_store().scores())
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(incremental.files, "touch", stop)
        open_store().apply("abandoned", reviews(spark, [make_review(0, "A", "w")]))
    assert_same_rows(open_store().scores(), scores_before)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(incremental, "score_features", stop)
        open_store().apply("second", reviews(spark, second))
    assert_same_rows(open_store().scores(), scores_before)
    assert not open_store().apply("2023/first_half", reviews(spark, first))
    assert_same_rows(
        open_store().scores(),
        score_products(reviews(spark, first + second), catalog, AS_OF),
    )
    assert_same_rows(
        open_store().scores().select("parent_asin", "review_count"),
        [("B", 2), ("C", 1)],
    )

    later_as_of = datetime(2025, 7, 1)
    assert open_store(later_as_of).apply("third", reviews(spark, third))
    all_reviews_df = reviews(spark, first + second + third)
    assert_same_rows(
        open_store(later_as_of).scores(),
        score_products(all_reviews_df, catalog, later_as_of),
    )


def test_features_from_totals_match_full_recompute_at_each_as_of(spark, tmp_path):
    timestamps = [
        to_epoch_millis(day)
        for day in ("2020-01-01", "2024-01-01", "2024-10-03", "2024-12-31")
    ]
    rows = [
        make_review(n, rating=n + 1, timestamp=ts, helpful_vote=n)
        for n, ts in enumerate(timestamps)
    ]
    reviews_df = cast_reviews(
        reviews(spark, [*rows, make_review(4, "B", None), make_review(5, user="v")])
    )
    reviews_df = reviews_df.withColumn(MICROS, unix_micros("date_reviewed"))
    review_table = BucketedTable(f"{tmp_path}/kept", reviews_df, ["user_id"])
    totals = ProductTotals(f"{tmp_path}/totals", review_table)
    for is_deleted, batch_df in (
        (False, reviews_df),
        (True, reviews_df.filter("review_seq IN (0, 4, 5)")),
    ):
        changes_df = batch_df.withColumn("is_deleted", lit(is_deleted))
        totals.apply(
            str(is_deleted),
            review_table.upsert(str(is_deleted), changes_df, ["user_id", "review_seq"]),
        )
    for as_of in (AS_OF, datetime(2025, 1, 1, 0, 0, 1)):
        expected = product_features(reviews_df.filter("review_seq IN (1, 2, 3)"), as_of)
        features_df = totals.features(as_of, DEFAULT_RULES)
        assert_same_rows(features_df.select(expected.columns), expected)
    assert f"GreaterThanOrEqual({MICROS}" in get_query_plan(features_df, "formatted")


def test_large_upsert_updates_totals_without_join(spark, tmp_path, monkeypatch):
    rows = [
        make_review(n, "ABC"[n % 3], [None, "u", "v", "w"][n % 4]) for n in range(20)
    ]
    reviews_df = cast_reviews(reviews(spark, rows)).withColumn(
        MICROS, unix_micros("date_reviewed")
    )
    review_table = BucketedTable(f"{tmp_path}/kept", reviews_df, ["user_id"])
    totals = ProductTotals(f"{tmp_path}/totals", review_table)
    original_stage = product_totals.stage

    def assert_no_join_and_stage(sums_df):
        assert "Join" not in get_query_plan(sums_df)
        return original_stage(sums_df)

    monkeypatch.setattr(product_totals, "stage", assert_no_join_and_stage)
    monkeypatch.setattr(upserts, "_MAX_GIVEN_HASHES", 0)
    for is_deleted, batch_df in (
        (False, reviews_df),
        (True, reviews_df.filter("review_seq IN (0, 9, 19)")),
    ):
        changes_df = batch_df.withColumn("is_deleted", lit(is_deleted))
        totals.apply(
            str(is_deleted),
            review_table.upsert(str(is_deleted), changes_df, ["user_id", "review_seq"]),
        )
    expected = product_features(
        reviews_df.filter("review_seq NOT IN (0, 9, 19)"), AS_OF
    )
    assert_same_rows(
        totals.features(AS_OF, DEFAULT_RULES).select(expected.columns), expected
    )


def test_listing_feed_merge_is_idempotent_and_order_independent(
    spark, odd_tables, tmp_path
):
    meta_df, updates_df = (
        read_table(spark, odd_tables, name) for name in ("product_meta", "meta_updates")
    )
    ProductTable(f"{tmp_path}/products", meta_df).merge(
        updates_df.filter("update_id > 150")
    )

    reopened_table = ProductTable(f"{tmp_path}/products", meta_df)
    reopened_table.merge_feed(updates_df, batches=2)
    assert_matches_sql(
        reopened_table.read().drop("changed_at"),
        statement("upsert_product_meta"),
        odd_tables,
    )
