"""Tests for features, outlier flags, confidence and reliability, using hand-checkable cases."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import col, explode, lit

from tests.builders import (
    AS_OF,
    DAY_MS,
    HOUR_MS,
    create_listings_df,
    to_epoch_millis,
    make_review,
    reviews,
    create_df,
)
from tests.compare import assert_same_rows, get_query_plan
from truestars.columns import MissingColumnsError
from truestars.operators.features import (
    aggregate_by_product,
    rating_aggregates,
    time_aggregates,
)
from truestars.operators.list_features import add_list_features
from truestars.operators.listings import listed_product_keys
from truestars.operators.outliers import (
    cap_at_quantile,
    cap_votes_and_flag_outliers,
    flag_outliers,
)
from truestars.operators.products import SCORED_COLUMNS, score_products
from truestars.operators.reviews import cast_reviews
from truestars.operators.scoring import with_confidence, with_reliability
from truestars.operators.stages import (
    ProductTables,
    clean_products,
    score_nested_products,
    score_product_tables,
)
from truestars.rules import DEFAULT_RULES
from truestars.sources.tables import read_table
from truestars.sources.workspace import stage

EXAMPLE_REVIEWS = [
    ("A", "u1", 5, "a1", "2000-01-01", 2, True),
    ("A", "u2", 4, "a2", "2000-06-01", 0, True),
    ("A", "u3", 2, "a3", "2001-01-01", 1, True),
    (
        "A",
        "u4",
        1,
        "a4",
        "2001-05-04",
        0,
        False,
    ),  # exactly 90 days old, so counts as recent
    ("A", "u1", 5, "a5", "2001-08-01", 0, True),
    (
        "B",
        "u1",
        1,
        "a1",
        "2001-01-01",
        9,
        True,
    ),  # duplicates the first row under another product
    ("B", "u5", 4, "b1", "2001-07-03", 0, True),
    (
        "C",
        "u6",
        1,
        "c1",
        "2000-08-02",
        1,
        False,
    ),  # exactly 365 days old, so no age reward
    ("C", "u7", 5, "c2", "2001-01-01", 0, True),
    ("D", "u2", 1, "d1", "1999-08-02", 100, True),  # still an outlier after capping
    ("D", "u3", 2, "d2", "2000-01-01", 0, True),
    ("D", "u4", 5, "d3", "2000-02-01", 0, True),
    ("E", "u8", 3, "e1", "2001-08-02", 2, False),
    (
        "Z",
        "u9",
        5,
        "z1",
        "2001-01-01",
        500,
        True,
    ),  # not in the catalog, so must not affect the cap
]
EXPECTED_SCORES = {
    "parent_asin": list("ABCDE"),
    "review_count": [5, 1, 2, 3, 1],
    "avg_rating": [3.4, 4, 3, 2.666667, 3],
    "rating_std": [1.624808, 0, 2, 1.699673, 0],
    "rating_skew": [-0.567163, 0, 0, 1.293343, 0],
    "rating_kurtosis": [-2.231405, 0, -2, -1.5, 0],
    "helpful_votes": [3, 0, 1, 96.12, 2],
    "verified_ratio": [0.8, 1, 0.5, 1, 0],
    "review_age_days": [579, 30, 365, 731, 0],
    "recent_review_ratio": [0.4, 1, 0, 0, 1],
    "review_velocity": [0.259067, 1, 0.164384, 0.123119, None],
    "unique_users": [4, 1, 2, 3, 1],
    "repeat_reviewer_ratio": [0.25, 0, 0, 0, 0],
    "helpful_outlier": [False, False, False, True, False],
    "confidence_score": [4.360517, 3.638629, 2.207944, 2.901520, 2.109861],
    "reliability_score": [3.270388, 0.909657, 0, 0, 0.527465],
}

FEATURE_SCHEMA = (
    "avg_rating double, review_count long, unique_users long, verified_ratio double, "
    "review_age_days long, rating_outlier boolean, helpful_outlier boolean, "
    "repeat_reviewer_ratio double, recent_review_ratio double, review_velocity double"
)
BOUNDARY_FEATURES = {
    "avg_rating": 3.0,
    "review_count": 5,
    "unique_users": 10,
    "verified_ratio": 0.7,
    "review_age_days": 365,
    "rating_outlier": False,
    "helpful_outlier": False,
    "repeat_reviewer_ratio": 0.0,
    "recent_review_ratio": 0.8,
    "review_velocity": 10.0,
}


def column(df, name):
    return df.toArrow().column(name).to_pylist()


def test_score_products_matches_worked_example(spark):
    fields = ["rating", "text", "timestamp", "helpful_vote", "verified_purchase"]
    rows = [
        make_review(
            seq,
            product,
            user,
            **dict(zip(fields, [rating, text, to_epoch_millis(day), votes, verified]))
        )
        for seq, (product, user, rating, text, day, votes, verified) in enumerate(
            EXAMPLE_REVIEWS
        )
    ]
    catalog_df = listed_product_keys(create_listings_df(spark, "ABCDEF"))
    scored_df = score_products(
        reviews(spark, rows[::-1]), catalog_df, datetime(2001, 8, 2)
    )
    actual = scored_df.orderBy("parent_asin").toArrow().to_pydict()
    for name, expected in EXPECTED_SCORES.items():
        assert actual[name] == pytest.approx(expected, abs=1e-6), name


def test_confidence_terms_use_exclusive_thresholds(spark):
    cases = [
        ({}, 3.0),
        ({"review_count": 4}, 2.0),
        ({"unique_users": 11}, 3.5),
        ({"verified_ratio": 0.71}, 3.5),
        ({"verified_ratio": float("nan"), "review_age_days": None}, 3.0),
        ({"review_age_days": 366}, 3.5),
        ({"recent_review_ratio": 0.81}, 3.0),
        ({"review_velocity": 10.1}, 3.0),
        ({"recent_review_ratio": 0.81, "review_velocity": 10.1}, 2.5),
        ({"rating_outlier": True, "helpful_outlier": True}, 2.0),
        ({"repeat_reviewer_ratio": 0.25}, 2.5),
        ({"repeat_reviewer_ratio": None}, None),
        ({"avg_rating": None, "review_count": 1}, 0.0),
        ({"avg_rating": 10.0}, 5.0),
    ]
    df = create_df(
        spark, FEATURE_SCHEMA, [BOUNDARY_FEATURES | overrides for overrides, _ in cases]
    )
    assert column(with_confidence(df), "confidence_score") == [
        score for _, score in cases
    ]


def test_confidence_uses_custom_rules(spark):
    rules = replace(DEFAULT_RULES, diverse_above_users=5, reward=1.0)
    df = create_df(spark, FEATURE_SCHEMA, [BOUNDARY_FEATURES])
    assert column(with_confidence(df, rules), "confidence_score") == [4.0]


def test_reliability_rules_apply_in_order(spark):
    cases = [
        ({"repeat_reviewer_ratio": 0.25}, 1.5),
        ({"repeat_reviewer_ratio": 7.0}, 0.0),
        ({"unique_users": 3}, 2.0),
        ({"unique_users": 2}, 0.0),
        ({"helpful_outlier": True}, 0.0),
        ({"review_count": 1, "unique_users": 1, "rating_outlier": True}, 0.5),
    ]
    df = create_df(
        spark, FEATURE_SCHEMA, [BOUNDARY_FEATURES | overrides for overrides, _ in cases]
    )
    scored_df = df.withColumn("confidence_score", lit(2.0))
    assert column(with_reliability(scored_df), "reliability_score") == [
        score for _, score in cases
    ]
    assert set(column(with_reliability(df), "reliability_score")) == {0.0}
    confidence_only_df = scored_df.select("confidence_score")
    assert set(column(with_reliability(confidence_only_df), "reliability_score")) == {
        2.0
    }


def test_error_lists_all_missing_required_columns(spark):
    df = create_df(spark, FEATURE_SCHEMA, []).drop(
        "avg_rating", "unique_users", "review_velocity"
    )
    with pytest.raises(MissingColumnsError) as exc_info:
        with_confidence(df)
    assert exc_info.value.missing == ["avg_rating", "unique_users"]


def test_rating_moments_handle_small_samples_and_edge_cases(spark):
    cases = {
        "constant": ([4, 4, 4], (4.0, 0.0, 0.0, 0.0)),
        "with null": ([5, None, 3], (4.0, 1.0, None, None)),
        "one null": ([None], (None, 0.0, 0.0, 0.0)),
        "all null": ([None, None], (None, None, None, None)),
        "pair": ([1, 5], (3.0, 2.0, 0.0, -2.0)),
        "far from zero": (
            [1e6 + 1, 1e6 + 1, 1e6 + 3, 1e6 + 3],
            (1e6 + 2, 1.0, 0.0, -6.0),
        ),
    }
    columns = [
        "parent_asin",
        "avg_rating",
        "rating_std",
        "rating_skew",
        "rating_kurtosis",
    ]
    expected = [(name, *moments) for name, (_, moments) in cases.items()]
    nested_df = create_df(
        spark,
        "parent_asin string, user_rating array<double>, review_count long",
        [(name, ratings, len(ratings)) for name, (ratings, _) in cases.items()],
    )
    flat_df = nested_df.withColumn("user_rating", explode("user_rating"))
    assert_same_rows(
        aggregate_by_product(flat_df, **rating_aggregates()).select(columns), expected
    )
    assert_same_rows(add_list_features(nested_df, AS_OF).select(columns), expected)


def test_review_age_is_floored_to_whole_days(spark):
    offsets = {
        "a": -2 * HOUR_MS,
        "b": 2 * HOUR_MS,
        "c": -90 * DAY_MS,
        "d": -90 * DAY_MS - 1,
    }
    rows = [
        make_review(0, key, timestamp=to_epoch_millis("2025-01-01") + ms)
        for key, ms in offsets.items()
    ]
    typed_df = cast_reviews(
        reviews(spark, [*rows, make_review(0, "e", timestamp=None)])
    )
    assert_same_rows(
        aggregate_by_product(typed_df, **time_aggregates(AS_OF)).drop("review_count"),
        [
            ("a", 0, 1.0, None),
            ("b", -1, 1.0, None),
            ("c", 90, 1.0, 1 / 3),
            ("d", 90, 0.0, 1 / 3),
            ("e", None, 0.0, None),
        ],
    )


@pytest.mark.parametrize(
    "method, values, flagged",
    [
        ("zscore", ["5"] * 11 + ["1", "junk", None], ["1"]),
        ("zscore", ["5"] * 9 + ["1"], []),
        ("zscore", ["4.1"] * 20, []),
        ("iqr", ["0", "0", "0", "0", "1", None], ["1"]),
        ("iqr", ["-2", "1", "2", "3", "6"], []),
        ("anything else", ["0"] * 20 + ["99"], []),
    ],
)
def test_outlier_methods(spark, method, values, flagged):
    result_df = flag_outliers(
        create_df(spark, "x string", zip(values)), "x", "flag", method
    )
    assert_same_rows(result_df, [(value, value in flagged) for value in values])


def test_combined_cap_and_flag_matches_sequential_steps(spark):
    vote_totals = [
        [9],
        [0, 100],
        [0, 1, 100],
        [0, 0, 1, 100],
        [-50, 3, 3, 4],
        [0, 0, 0, 0, 1],
    ]
    rows = [
        (group, votes, 4.0)
        for group, values in enumerate(vote_totals)
        for votes in values
    ]
    products_df = create_df(spark, "group int, raw_votes long, avg_rating double", rows)
    uncapped_df = products_df.withColumn("helpful_votes", col("raw_votes"))
    capped_df = cap_at_quantile(uncapped_df, "helpful_votes", 0.99, ["group"])
    sequential_df = flag_outliers(
        capped_df, "helpful_votes", "helpful_outlier", "iqr", by=["group"]
    )
    combined_df = cap_votes_and_flag_outliers(products_df, by=["group"])
    assert_same_rows(combined_df.select(sequential_df.columns), sequential_df)


@pytest.mark.parametrize("page_size", [None, 7])
def test_nested_and_paged_scores_match_flat_scores(
    spark, odd_tables, as_if_large, page_size
):
    reviews_df, meta_df = (
        read_table(spark, odd_tables, name) for name in ("reviews", "product_meta")
    )
    cleaned_df = stage(
        clean_products(reviews_df, meta_df, page_size).withColumn(
            "work_array", lit([1])
        )
    )
    if page_size is None:
        scored_df = score_nested_products(cleaned_df, AS_OF)
        assert len(scored_df.columns) == 30
    else:
        scored_df, pages_df = score_product_tables(
            ProductTables.from_pages(cleaned_df), AS_OF
        )
        assert len({*scored_df.columns, *pages_df.columns} - {"page_no"}) == 30
        assert "Exchange" not in get_query_plan(pages_df)
    assert_same_rows(
        scored_df.select("parent_asin", *SCORED_COLUMNS),
        score_products(reviews_df, listed_product_keys(meta_df), AS_OF),
    )
