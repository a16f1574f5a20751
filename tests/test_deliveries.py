"""Tests that loading dumps incrementally produces the same rows as a single full load."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import AS_OF, create_listings_df, write_jsonl
from tests.compare import assert_same_rows
from truestars import cli
from truestars.jobs import deliveries, incremental
from truestars.jobs.deliveries import refresh_from_dumps
from truestars.jobs.intake import ingest_dumps, load_dump
from truestars.plans.scores import product_scores
from truestars.sources.dumps import REVIEW_DUMP, PositionConflictError
from truestars.streaming.intake import dedup_reviews


def make_dump_record(product, user, rating, text):
    return {"parent_asin": product, "user_id": user, "rating": rating, "text": text}


def stop(*_):
    raise RuntimeError("stopped on purpose")


@pytest.fixture
def dumps(tmp_path):
    """Write two dumps. The second starts by repeating the first's last review on a new product."""
    # The truncated line is synthetic test data.
    first = [
        make_dump_record("P1", "a", 1, "one"),
        "",
        '{"cut',
        make_dump_record("P1", "b", 5, "same"),
    ]
    second = [
        make_dump_record("P2", "b", 2, "same"),
        make_dump_record("P2", "c", 4, "two"),
    ]
    return write_jsonl(tmp_path / "1.jsonl.gz", first), write_jsonl(
        tmp_path / "2.jsonl.gz", second
    )


def test_sequenced_loads_match_full_load_in_store_and_stream(
    spark, dumps, tmp_path, output
):
    create_listings_df(spark, ["P1", "P2"]).write.parquet(f"{tmp_path}/meta")
    source_dir, loaded_paths = f"{tmp_path}/in", []

    def load_and_refresh(dump_path, name, extra_args):
        options = [f"--input={dump_path}", f"--output={tmp_path}/{name}", *extra_args]
        assert cli.main(["load", "reviews", *options]) == 0
        loaded_paths.append(f"{tmp_path}/{name}/table")
        spark.read.parquet(loaded_paths[-1]).write.parquet(source_dir, mode="append")
        delivery_args = [
            f"--delivery={loaded_paths[-1]}",
            f"--name={name}",
            f"--meta={tmp_path}/meta",
        ]
        return cli.main(["refresh", *delivery_args, f"--output={output}"])

    def run_dedup_stream():
        stream_df = spark.readStream.schema(
            spark.read.parquet(source_dir).schema
        ).parquet(source_dir)
        return dedup_reviews(stream_df, f"{tmp_path}/stream").catch_up()

    assert load_and_refresh(dumps[0], "first", []) == 0
    run_dedup_stream()
    assert load_and_refresh(dumps[1], "second", ["--after", *loaded_paths]) == 0
    full_load_df = load_dump(
        spark, dumps, REVIEW_DUMP.with_every_field(), f"{tmp_path}/joint"
    )
    assert_same_rows(spark.read.parquet(*loaded_paths), full_load_df)
    columns = ["parent_asin", "review_count", "avg_rating"]
    scores_df = incremental.read_scores(spark, output).select(columns)
    assert_same_rows(scores_df, [("P1", 2, 3.0), ("P2", 1, 4.0)])
    assert_same_rows(
        run_dedup_stream().select("review_seq", "copies"), [(1, 1), (2, 2), (4, 1)]
    )

    assert load_and_refresh(dumps[1], "numbered-anew", []) == 1
    with pytest.raises(StreamingQueryException, match="already stored at position 1"):
        run_dedup_stream()


def test_deliveries_apply_exactly_once_after_failures(
    spark, dumps, tmp_path, output, monkeypatch
):
    def write_meta(name, *stores):
        return write_jsonl(
            tmp_path / name, [{"parent_asin": p, "store": s} for p, s in stores]
        )

    def refresh(review_paths, meta_paths):
        scores_df = refresh_from_dumps(spark, review_paths, meta_paths, output, AS_OF)
        return scores_df.select(*scores_df.columns[:5], "avg_rating")

    first_meta = write_meta("a.jsonl", ("P1", "one"))
    second_meta = write_meta("b.jsonl", ("P1", "x"), ("P2", "two"))
    p1 = ("P1", 1, "One", 1, 2, 3.0)
    p2 = ("P2", 3, "Two", 4, 4, 4.0)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(deliveries.files, "touch", stop)
        refresh(dumps[1], second_meta)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(incremental, "score_features", stop)
        refresh(dumps[0], first_meta)
    assert_same_rows(refresh(dumps[1], []), [p1])
    assert_same_rows(refresh([], second_meta), [p1, p2])

    paths_before = set((tmp_path / "out").rglob("*"))
    assert_same_rows(refresh(dumps[0], first_meta), [p1, p2])
    assert set((tmp_path / "out").rglob("*")) == paths_before
    expected = product_scores(spark, output)
    assert_same_rows(
        incremental.read_scores(spark, output).select(expected.columns), expected
    )
    quarantine_df = spark.read.parquet(f"{output}/quarantine/reviews")
    assert_same_rows(quarantine_df.select("file_name", "line_no"), [("1.jsonl.gz", 3)])


def test_delivery_rejects_position_conflict_with_another_load(spark, dumps, output):
    ingest_dumps(spark, dumps[0], dumps[0], output)
    with pytest.raises(PositionConflictError, match="would reuse their positions"):
        refresh_from_dumps(spark, dumps[1], [], output, AS_OF)
    assert cli.main(["deliver", "--reviews", dumps[1], f"--output={output}"]) == 1
