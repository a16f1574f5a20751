"""Test bucketed table upserts, partition pruning and crash recovery."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, raise_error

from tests.builders import create_df
from tests.compare import assert_same_rows, get_query_plan
from truestars.sources import upserts
from truestars.sources.upserts import BUCKETS_SETTING, BucketedTable, read_upserted

ROW_SCHEMA = "key int, value long"


def summed(rows):
    return rows.groupBy("key").agg(F.sum("value").alias("value"))


def list_data_files(tmp_path):
    return set((tmp_path / "out").glob("bucket=*/*.parquet"))


def test_upserts_match_reference_dict(spark, output):
    table, state = BucketedTable(output, create_df(spark, ROW_SCHEMA, []), ["key"]), {}
    assert read_upserted(spark, output).isEmpty()
    for step in range(4):
        changes = [(step % 3, step, False), (None, step, step == 3)]
        table.upsert(
            str(step),
            create_df(spark, f"{ROW_SCHEMA}, is_deleted boolean", changes),
            ["key"],
        )
        state |= {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        expected = [(key, value) for key, value in state.items() if value is not None]
        assert_same_rows(read_upserted(spark, output), expected)


def test_only_affected_buckets_are_read_and_rewritten(
    spark, tmp_path, output, configure
):
    df = create_df(spark, ROW_SCHEMA, [(n, 0) for n in range(200)])
    BucketedTable(output, df, ["key"]).upsert("all", df, ["key"])
    files_before = list_data_files(tmp_path)

    configure(BUCKETS_SETTING, "3")
    reopened = BucketedTable(output, df, ["key"])
    reopened.synchronize(
        "one", df.withColumn("value", (df.key == 7).cast("long")), ["key"]
    )
    assert len(files_before) == 8 and len(files_before - list_data_files(tmp_path)) == 1
    matched = reopened.matching(create_df(spark, "key long", [(7,)]))
    assert "PartitionFilters: [isnotnull(bucket" in get_query_plan(matched)
    assert_same_rows(matched, [(7, 1)])

    reopened.synchronize("none", df.limit(0), ["key"])
    assert read_upserted(spark, output).isEmpty()


@pytest.mark.parametrize(
    ("given", "found", "near"),
    [(9, 0, 2), (0, 9, 2), (0, 0, 51)],
    ids=["few", "new", "many"],
)
def test_unaffected_rows_bypass_merge(
    spark, output, configure, monkeypatch, given, found, near
):
    configure(BUCKETS_SETTING, "1")
    df = create_df(spark, ROW_SCHEMA, [(key, 1) for key in (None, *range(50))])
    table = BucketedTable(output, df, ["key"])
    table.upsert("all", df, ["key"])
    updates = create_df(spark, ROW_SCHEMA, [(None, 1), (0, 1), (50, 1)])
    original_write = upserts.write_partitions

    def merge_updates(existing):
        assert existing.count() == near
        return summed(existing.unionByName(updates))

    def write_asserting_no_shuffle(pending, *args):
        assert "Exchange" not in get_query_plan(pending)
        original_write(pending, *args)

    monkeypatch.setattr(upserts, "_MAX_GIVEN_HASHES", given)
    monkeypatch.setattr(upserts, "_MAX_FOUND_HASHES", found)
    monkeypatch.setattr(upserts, "_MIN_FILE_BYTES", 0)
    monkeypatch.setattr(upserts, "write_partitions", write_asserting_no_shuffle)
    table.revise("more", updates.select("key"), merge_updates, mostly_new=True)
    assert_same_rows(
        table.read(), [(None, 2), (0, 2), *[(key, 1) for key in range(1, 51)]]
    )


def test_upsert_is_idempotent_across_retries_and_failures(spark, output, monkeypatch):
    increments = create_df(spark, ROW_SCHEMA, [(1, 1), (2, 1)])

    def run_upsert(step, merge=summed):
        BucketedTable(output, increments, ["key"]).upsert(
            step, increments, ["key"], merge
        )

    def truncate_buckets_and_fail(rows, path, _):
        for bucket in range(8):
            rows.drop("bucket").limit(0).write.parquet(
                f"{path}/bucket={bucket}", mode="overwrite"
            )
        raise RuntimeError("stopped on purpose")

    run_upsert("first")
    run_upsert("first")
    with pytest.raises(Exception, match="stopped on purpose"):
        run_upsert(
            "second",
            lambda rows: rows.filter(isnull(raise_error("stopped on purpose"))),
        )
    assert_same_rows(read_upserted(spark, output), increments)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(upserts, "write_partitions", truncate_buckets_and_fail)
        run_upsert("second")
    run_upsert("second")
    assert_same_rows(read_upserted(spark, output), [(1, 2), (2, 2)])
