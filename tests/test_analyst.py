"""Test that SQL functions run in the JVM and match the DataFrame operators under any rules."""

import math
import random
from dataclasses import replace

import pytest

from tests.builders import create_listings_df, create_df
from tests.compare import assert_same_rows, get_query_plan, collect_rows
from tests.odd_tables import PRICES, STORES, TEXTS, TITLES
from truestars import cli
from truestars.analyst.functions import (
    CONFIDENCE_RULES,
    RELIABILITY_RULES,
    register_functions,
    register_score_table,
)
from truestars.functions.text import remove_special_chars, strip
from truestars.operators.listings import clean_listings
from truestars.operators.scoring import with_scores
from truestars.rules import DEFAULT_RULES

FEATURES = {
    "avg_rating double": [None, math.nan, 1.0, 3.5, 4.9],
    "review_count long": [None, 1, 2, 5, 6, 40],
    "unique_users long": [None, 2, 3, 10, 11, 30],
    "verified_ratio double": [None, 0.7, 0.8, 1.0],
    "review_age_days long": [None, -1, 365, 400, 900],
    "rating_outlier boolean": [None, True, False, False, False],
    "helpful_outlier boolean": [None, True, False, False, False],
    "helpful_votes double": [None, -3.0, 0.0, 12.5],
    "verified_purchases long": [None, 0, 7],
    "repeat_reviewer_ratio double": [None, 0.0, 0.0, 0.25, 1.5],
    "recent_review_ratio double": [None, 0.8, 0.9, 1.0],
    "review_velocity double": [None, 10.0, 11.0, 50.0],
}
RULE_OVERRIDES = {
    name: getattr(DEFAULT_RULES, name) * (1.13 + n / 200)
    for n, name in enumerate((*CONFIDENCE_RULES, *RELIABILITY_RULES))
}


@pytest.fixture
def features(spark):
    rng = random.Random(5)
    rows = [tuple(map(rng.choice, FEATURES.values())) for _ in range(2000)]
    return create_df(spark, ", ".join(FEATURES), rows).repartition(2)


@pytest.mark.parametrize(
    "aliases", [{}, {"O'Neil 3M": "back\\slash $1 {x};\n", "Crème Co": "CC"}]
)
def test_sql_listing_cleaning_matches_dataframe_operators(spark, aliases):
    stores = [*STORES, "ßeta ǆungla ΟΔΟΣ", "ﬁne-ÉCLAT İz"]
    rows = [
        {
            "title": TITLES[n % len(TITLES)],
            "store": store,
            "price": PRICES[n % len(PRICES)],
        }
        for n, store in enumerate(stores)
    ]
    meta_df = create_listings_df(spark, rows)
    register_functions(spark, aliases=aliases)
    select_list = "clean_title(title), clean_brand(store), clean_price(price), price_unavailable(price)"
    columns = ["product_title", "product_store", "product_price", "price_unavailable"]
    assert_same_rows(
        spark.sql(f"SELECT {select_list} FROM {{meta}}", meta=meta_df),
        clean_listings(meta_df, aliases).select(columns),
    )


def test_sql_text_cleaning_matches_dataframe_operators(spark):
    register_functions(spark)
    texts_df = create_df(spark, "text string", [(text,) for text in TEXTS])
    assert_same_rows(
        texts_df.selectExpr("clean_text(text)", "remove_special_chars(text)"),
        texts_df.fillna("").select(strip("text"), remove_special_chars("text")),
    )
    truncated_df = spark.sql("SELECT clean_title(' a long title', max_length => 9)")
    assert collect_rows(truncated_df) == [("a long...",)]


def test_rule_parameters_default_to_registered_rules_and_accept_overrides(
    spark, features
):
    def query_table_function(function_call):
        # The DataFrame operators also fill null totals with 0, whereas SQL passes them through.
        return spark.sql(f"FROM {function_call}").fillna(
            0, ["helpful_votes", "verified_purchases"]
        )

    register_functions(spark)
    register_score_table(features)
    default_scores_df = query_table_function("scored_products()")
    assert_same_rows(default_scores_df, with_scores(features))
    assert not any(
        node in get_query_plan(default_scores_df)
        for node in ("Python", "Join", "Cartesian")
    )

    custom_rules = replace(DEFAULT_RULES, **RULE_OVERRIDES)
    named_args = ", ".join(
        f"{name} => {value}D" for name, value in RULE_OVERRIDES.items()
    )
    assert_same_rows(
        query_table_function(f"scored_products({named_args})"),
        with_scores(features, custom_rules),
    )
    register_score_table(features, "by_other_rules", custom_rules)
    assert_same_rows(
        query_table_function("by_other_rules()"), with_scores(features, custom_rules)
    )


def test_optional_features_can_be_omitted(spark):
    register_functions(spark)
    query = """
        SELECT confidence_score(4, 3, 3, 1, 10, false, false),
               confidence_score(4, 3, 3, 1, 10, false, false, low_volume_below => 2.5),
               reliability_score(4, 2, 2, false, false),
               reliability_score(4, 2, 2, false, false, few_reviewers_below => 1.5)
    """
    assert collect_rows(spark.sql(query)) == [(3.5, 4.5, 0.0, 4.0)]


def test_cli_runs_sql_with_registered_functions(spark, features, tmp_path, output):
    with_scores(features).write.parquet(f"{tmp_path}/scored")
    statement = """
        SELECT clean_brand('acme'), max(confidence_score) FROM scored_products(max_score => 2)
    """
    assert (
        cli.main(
            ["sql", statement, f"--scored={tmp_path}/scored", f"--output={output}"]
        )
        == 0
    )
    assert collect_rows(spark.read.parquet(f"{output}/result")) == [("Acme", 2.0)]
