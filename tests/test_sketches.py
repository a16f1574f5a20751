"""Tests that sketch estimates stay within their documented error bounds."""

from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from tests.builders import make_review, reviews
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from truestars.insights import sketches
from truestars.plans import estimates, inputs
from truestars.plans.statements import statement


@pytest.mark.parametrize(
    "query, exact",
    [
        (estimates.approx_unique_reviewers, "unique_reviewers"),
        (estimates.approx_brand_reviewers, "rolling_brand_reviewers"),
    ],
)
def test_distinct_counts_are_exact_at_low_cardinality(
    spark, sample_tables, odd_tables, query, exact
):
    for tables_dir in (sample_tables, odd_tables):
        assert_matches_sql(query(spark, tables_dir), statement(exact), tables_dir)


def test_high_cardinality_estimate_is_accurate_and_independent_of_partitioning(spark):
    df = spark.range(400_000).select(
        lit("P").alias("parent_asin"),
        (col("id") % 150_000).cast("string").alias("user_id"),
    )
    ((_, row_count, estimated_users),) = collect_rows(sketches.unique_reviewers(df))
    assert row_count == 400_000
    assert estimated_users == pytest.approx(150_000, rel=0.04)
    assert collect_rows(sketches.unique_reviewers(df.repartition(1))) == [
        ("P", row_count, estimated_users)
    ]


def test_percentiles_are_within_rank_error_bound(spark, sample_tables):
    products = inputs.product_totals(spark, sample_tables).toArrow().to_pydict()
    rows = collect_rows(estimates.approx_outlier_thresholds(spark, sample_tables))
    assert len(rows) == 12
    for metric, percentile, count, value in rows:
        values = sorted(x for x in products[metric] if x is not None)
        ranks = [rank for rank, x in enumerate(values, 1) if x == value]
        assert count == len(values)
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.001 * count + 1
        )


def test_percentiles_of_empty_input_are_null(spark):
    assert_same_rows(
        sketches.percentile_table(spark.range(0), ["id"], [50]), [("id", 50, 0, None)]
    )


def test_finds_frequent_texts_when_cardinality_exceeds_sketch_capacity(spark):
    n = col("id") % 10_000
    text = (
        when(n < 20, " Just Enough").when(n < 29, "too rare").when(n < 3000, "GREAT\n")
    )
    df = spark.range(0, 300_000, numPartitions=2).select(
        coalesce(text, col("id").cast("string")).alias("text")
    )
    actual = {
        text: (count, total)
        for text, count, total in collect_rows(sketches.frequent_texts(df))
    }
    assert actual == {
        "just enough": (pytest.approx(600, abs=300), 300_000),
        "great": (pytest.approx(89_130, abs=300), 300_000),
    }


def test_frequent_text_counts_are_within_error_bound(spark, sample_tables):
    texts = collect_rows(inputs.reviews(spark, sample_tables).select("text"))
    exact_counts = Counter(
        text.strip().lower() for (text,) in texts if text and text.strip()
    )
    total = exact_counts.total()
    approx_counts = {
        text: count
        for text, count, _ in collect_rows(
            estimates.approx_frequent_texts(spark, sample_tables)
        )
    }
    assert {
        text for text, count in exact_counts.items() if count >= 0.002 * total
    } <= approx_counts.keys()
    assert all(exact_counts[text] >= 0.001 * total for text in approx_counts)
    assert all(
        abs(exact_counts[text] - count) <= 0.001 * total
        for text, count in approx_counts.items()
    )


def test_blank_texts_are_not_counted(spark):
    blank_reviews = [make_review(1, text=None), make_review(2, text=" \x1f")]
    assert sketches.frequent_texts(reviews(spark, blank_reviews)).isEmpty()
