"""Tests that skew-safe windows, joins and quantiles match standard results and spread hot keys."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when, zeroifnull

from tests.builders import AS_OF, create_df
from tests.compare import assert_same_rows, get_query_plan, collect_rows
from truestars.insights.content import review_quality
from truestars.operators.features import (
    FEATURE_INPUTS,
    attach_product_stats,
    product_features,
)
from truestars.operators.ordered import top_n_per_group, with_preceding_aggregates
from truestars.operators.quantiles import Quantile, group_quantiles, table_quantiles
from truestars.operators.reviews import deduplicate_reviews
from truestars.operators.skew import salted_join, find_hot_keys
from truestars.sources.tables import read_table

FRACTIONS = [0.0, 0.25, 0.5, 0.99, 1.0]


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows: a third with key 0, a sixth with a null key, the rest with unique keys."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id"))
    return spark.range(9000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, as_if_large, how):
    lookup_df = create_df(
        spark, "key int, name string", [(0, "a"), (0, "b"), (2, "c"), (None, "d")]
    )
    joined_df = salted_join(skewed, lookup_df, ["key"], how, spread_by=["id"])
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(skewed, as_if_large):
    assert len(find_hot_keys(skewed, ["key"])) == 2
    joined_df = salted_join(
        skewed, skewed.groupBy("key").count(), ["key"], "left", spread_by=["id"]
    )
    partition_counts = Counter(
        collect_rows(joined_df.select(spark_partition_id(), col("count") == 3000))
    )
    assert (
        max(row_count for (_, is_hot), row_count in partition_counts.items() if is_hot)
        < 1000
    )


def test_salted_join_rejects_unsupported_join_type(skewed):
    with pytest.raises(ValueError, match="full join"):
        salted_join(skewed, skewed, ["key"], "full", spread_by=["id"])


@pytest.mark.parametrize("keys", [["key"], []])
def test_preceding_aggregates_match_standard_window(skewed, as_if_large, keys):
    df = skewed.dropna().withColumn("x", nullif(F.hash("id") % 5, lit(0)))
    window = (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        with_preceding_aggregates(
            df, keys, ["id"], {"sum": col("x")}, {"max": col("x")}
        ),
        df.select("*", zeroifnull(F.sum("x").over(window)), F.max("x").over(window)),
    )


def test_top_n_per_group_applies_limit_before_shuffle(skewed):
    assert "Partial" in get_query_plan(
        top_n_per_group(skewed, ["key"], ["id"], 3, "rank")
    )


def generate_samples():
    rng = random.Random(1)
    return {
        "single": [7.0],
        "few": [0.0, 1.0, 2.0, 3.0, 100.0],
        "ties": [0.0] * 900 + [float(rng.randint(-5, 5000)) for _ in range(100)],
        "narrow": [4 + rng.random() * 1e-9 for _ in range(500)] + [4.001],
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-200, 200) for _ in range(500)
        ],
    }


@pytest.mark.parametrize("name", generate_samples())
def test_table_quantiles_are_exact(spark, name):
    values = generate_samples()[name]
    df = create_df(spark, "x double", [(x,) for x in [*values, None, float("nan")]])
    actual = (
        spark.range(1)
        .select(*[q.value for q in table_quantiles(df, "x", FRACTIONS)])
        .first()
    )
    np.testing.assert_allclose(actual, np.quantile(values, FRACTIONS), rtol=1e-13)


def test_quantiles_of_all_null_column_are_null(spark):
    (median,) = table_quantiles(create_df(spark, "x double", [(None,)]), "x", [0.5])
    assert spark.range(1).select(median.value).first()[0] is None


def test_group_quantiles_are_exact(spark, as_if_large):
    df = create_df(
        spark,
        "name string, x double",
        [(n, x) for n, xs in generate_samples().items() for x in xs],
    )
    fractions_by_name = {f"q{i}": fraction for i, fraction in enumerate(FRACTIONS)}
    quantiles_df = group_quantiles(df, ["name"], "x", **fractions_by_name)
    rows = collect_rows(
        quantiles_df.select(
            "name", *[Quantile.from_struct(name).value for name in fractions_by_name]
        )
    )
    assert len(rows) == len(generate_samples())
    for name, *quantiles in rows:
        np.testing.assert_allclose(
            quantiles, np.quantile(generate_samples()[name], FRACTIONS), rtol=1e-13
        )


@pytest.mark.parametrize(
    "operator",
    [
        lambda reviews: product_features(
            deduplicate_reviews(reviews, FEATURE_INPUTS), AS_OF
        ),
        lambda reviews: attach_product_stats(
            deduplicate_reviews(reviews, FEATURE_INPUTS)
        ),
        review_quality,
    ],
)
def test_reviews_are_scanned_once_and_text_is_not_shuffled(
    spark, sample_tables, operator
):
    result_df = operator(read_table(spark, sample_tables, "reviews"))
    result_df.collect()
    assert get_query_plan(result_df).partition("Initial Plan")[0].count("FileScan") == 1
    plan_nodes = get_query_plan(result_df, "formatted").split("\n\n")
    assert not [node for node in plan_nodes if ") Exchange" in node and "text#" in node]
    assert not [
        node for node in plan_nodes if "ReadSchema" in node and "images" in node
    ]
