"""Tests that table diffs match a multiset difference and avoid shuffling unchanged rows."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import greatest, lit, timestamp_micros

from tests.builders import create_df
from tests.compare import assert_same_rows
from truestars import cli
from truestars.columns import MissingColumnsError
from truestars.operators import reconcile
from truestars.operators.reconcile import compare_tables

ROW_SCHEMA = "key string, name string, note string, tags array<string>"
FIELDS = ["name", "note", "tags"]


def random_rows(rng, count):
    keys = [None, "", "hot", "hot", "hot", *map(str, range(40))]
    texts = [None, "", "a", "null"]
    tag_lists = [None, (), (None,), ("a", "b"), ("b", "a"), ("a,b",)]
    return [
        (rng.choice(keys), *rng.choices(texts, k=2), rng.choice(tag_lists))
        for _ in range(count)
    ]


def test_compare_tables_matches_multiset_difference(spark, as_if_large):
    rng = random.Random(3)
    shared = random_rows(rng, 60)
    old = [
        *shared,
        *random_rows(rng, 15),
        ("swap", "a", "b", None),
        ("swap", "b", "a", None),
    ]
    old += shared[:3]
    new = [
        *shared,
        *random_rows(rng, 15),
        ("swap", "a", "a", None),
        ("swap", "b", "b", None),
    ]
    diff = compare_tables(
        create_df(spark, ROW_SCHEMA, old),
        create_df(spark, ROW_SCHEMA, new[::-1]),
        ["key"],
        FIELDS,
    )

    excess = {"old": Counter(old) - Counter(new), "new": Counter(new) - Counter(old)}
    assert_same_rows(
        diff.excess_rows(),
        [(*row, side, n) for side in excess for row, n in excess[side].items()],
    )

    def expected_summary(key):
        old_rows, new_rows = (
            [row for row in rows if row[0] == key] for rows in (old, new)
        )
        values = zip(FIELDS, list(zip(*old_rows))[1:], list(zip(*new_rows))[1:])
        changed_fields = [
            field for field, before, after in values if set(before) != set(after)
        ]
        change_type = (
            "changed" if old_rows and new_rows else "lost" if old_rows else "added"
        )
        return (
            key,
            change_type,
            len(old_rows),
            len(new_rows),
            (Counter(old_rows) & Counter(new_rows)).total(),
            changed_fields,
        )

    keys = {row[0] for rows in excess.values() for row in rows}
    assert_same_rows(diff.by_key(), list(map(expected_summary, keys)))


@pytest.mark.parametrize(
    ("max_buckets", "compared"), [(10, range(4, 5)), (1, range(5, 100))]
)
def test_compares_only_rows_in_mismatched_buckets(
    spark, monkeypatch, max_buckets, compared
):
    monkeypatch.setattr(reconcile, "_MAX_BUCKETS", max_buckets)
    old_df = spark.range(50_000).withColumn("at", timestamp_micros("id"))
    new_df = old_df.withColumn("at", timestamp_micros(greatest("id", lit(2))))
    diff = compare_tables(old_df, new_df, ["id"], ["at"])
    assert diff.tallies.count() in compared
    assert_same_rows(diff.by_key(), [(n, "changed", 1, 1, 0, ["at"]) for n in (0, 1)])


def test_equal_tables_have_empty_diff_and_missing_columns_raise(spark):
    df = create_df(spark, ROW_SCHEMA, random_rows(random.Random(0), 50))
    assert compare_tables(df, df.repartition(3), ["key"], FIELDS).tallies.isEmpty()
    with pytest.raises(MissingColumnsError, match="the new table lacks .* note"):
        compare_tables(df, df.drop("note"), ["key"], FIELDS)


def test_diff_command_compares_common_columns(spark, tmp_path, output):
    old_path = f"{tmp_path}/old"
    new_path = f"{tmp_path}/new"
    create_df(
        spark, "parent_asin string, n int, price int", [("A", 1, 5), ("A", 2, 5)]
    ).write.save(old_path)
    create_df(spark, "parent_asin string, price long", [("A", 5), ("B", 6)]).write.save(
        new_path
    )
    assert (
        cli.main(
            ["diff", f"--old={old_path}", f"--new={new_path}", f"--output={output}"]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/changes"),
        [("A", "changed", 2, 1, 1, []), ("B", "added", 0, 1, 0, [])],
    )
    excess_df = spark.read.parquet(f"{output}/excess_rows")
    assert_same_rows(excess_df, [("A", 5, "old", 1), ("B", 6, "new", 1)])
