"""Tests for dashboard tables and scenarios, using small hand-computed cases."""

import math
from datetime import date, datetime

import pytest

from tests.builders import (
    AS_OF,
    create_listings_df,
    to_epoch_millis,
    make_review,
    reviews,
    create_df,
)
from tests.compare import assert_same_rows
from truestars.insights import dashboard, scenarios
from truestars.operators.listings import clean_meta, listed_product_keys
from truestars.operators.products import score_products
from truestars.operators.scoring import GAINS, PENALTIES, confidence_breakdown

SCORED_SCHEMA = (
    "parent_asin string, product_store string, main_category string, review_count long, "
    "avg_rating double, confidence_score double, reliability_score double, product_title string"
)


def make_review_without_bonus(seq, product, user, rating, **fields):
    """Build a review that earns no bonus.

    With fewer than five such reviews, a product's confidence is its mean rating minus 1.
    """
    return make_review(
        seq, product, user, rating=rating, verified_purchase=False, **fields
    )


@pytest.fixture
def scored(spark):
    rows = [
        ("A", "Acme", "Hair", 1, 5.0, 5.0, 2.0),
        ("B", "Acme", "Hair", 3, 3.0, 1.0, 1.0),
        ("C", "Acme", None, 4, None, 3.0, 0.0),
        ("D", "Zed", "Hair", 2, 3.0, 4.5, 2.0),
    ]
    return create_df(spark, SCORED_SCHEMA, rows)


@pytest.fixture
def catalog(spark):
    return listed_product_keys(create_listings_df(spark, "ABC"))


def test_brand_confidence_is_weighted_by_review_count(scored):
    assert_same_rows(
        dashboard.aggregate_brand_confidence(scored),
        [("Acme", 3, 8, 3.0, 1.0, 2.5, 0.5), ("Zed", 1, 2, 4.5, 2.0, 4.5, 0.9)],
    )


def test_histogram_puts_max_score_in_last_bucket(scored):
    histogram_df = dashboard.score_histogram(scored).filter(
        "score_name = 'confidence_score'"
    )
    nonempty = {
        ("Hair", 2): (1, 1 / 3),
        ("Hair", 9): (2, 2 / 3),
        ("Unknown", 6): (1, 1.0),
    }
    keys = [
        (category, bucket) for category in ("Hair", "Unknown") for bucket in range(10)
    ]
    assert_same_rows(
        histogram_df.drop("score_name"), [k + nonempty.get(k, (0, 0.0)) for k in keys]
    )


def test_rollup_counts_distinct_reviewers_at_every_level(spark, scored):
    pairs = [("A", "u"), ("B", "u"), ("B", "v"), ("C", None), ("D", "v")]
    reviews_df = reviews(
        spark, [make_review(seq, *pair) for seq, pair in enumerate(pairs)]
    )
    assert_same_rows(
        dashboard.build_category_brand_rollup(scored, reviews_df),
        [
            ("all", "*", "*", 4, 10, 2, 3.375, 1.5),
            ("category", "Hair", "*", 3, 6, 2, 3.5, 2.0),
            ("category", "Unknown", "*", 1, 4, 0, 3.0, 0.0),
            ("brand", "*", "Acme", 3, 8, 2, 3.0, 1.0),
            ("brand", "*", "Zed", 1, 2, 1, 4.5, 2.0),
            ("category_brand", "Hair", "Acme", 2, 4, 2, 3.0, 1.5),
            ("category_brand", "Hair", "Zed", 1, 2, 1, 4.5, 2.0),
            ("category_brand", "Unknown", "Acme", 1, 4, 0, 3.0, 0.0),
        ],
    )


def test_review_count_breaks_reliability_ties_and_equal_ratings_share_rank(scored):
    top_products_df = dashboard.get_most_reliable_products(scored)
    assert_same_rows(
        top_products_df.select("parent_asin", "reliability_rank", "rating_rank"),
        [("D", 1, 2), ("A", 2, 1), ("B", 3, 2), ("C", 1, None)],
    )


def test_confidence_breakdown_by_product_and_brand(spark):
    rows = [make_review(1, "A", "u", helpful_vote=3), make_review(2, "A", "u")]
    rows.append(
        make_review_without_bonus(
            3, "B", "v", 2, helpful_vote=3, timestamp=to_epoch_millis("2020-01-01")
        )
    )
    brands_df = clean_meta(create_listings_df(spark, "AB"), ["product_store"])
    products_df = score_products(reviews(spark, rows), brands_df, AS_OF)
    vote_bonus = 0.1 * math.log(4)
    verified_bonus = 0.2 * math.log(3)
    assert_same_rows(
        confidence_breakdown(products_df).select("parent_asin", *GAINS, *PENALTIES),
        [
            ("A", 4.0, vote_bonus, verified_bonus, 0.0, 0.5, 0.0, 1.0, 2.0, 0.0, 0.0),
            ("B", 2.0, vote_bonus, 0.0, 0.0, 0.0, 0.5, 1.0, 0.0, 0.0, 0.0),
        ],
    )
    means = [3.0, vote_bonus, verified_bonus / 2, 0.0, 0.25, 0.25, -1.0, -1.0, 0.0, 0.0]
    assert_same_rows(
        dashboard.aggregate_brand_confidence_terms(products_df).drop("product_store"),
        list(zip([*GAINS, *PENALTIES], means, [2, 2, 1, 0, 1, 1, 2, 1, 0, 0])),
    )


def test_examples_skip_blank_text_and_badge_thresholds_are_inclusive(spark):
    rows = [
        make_review_without_bonus(1, "A", "u", 5, text=" "),
        make_review_without_bonus(2, "A", "v", 5, text=" first "),
    ]
    rows += [
        make_review_without_bonus(3, "B", "u", 3.5),
        make_review_without_bonus(4, "C", "u", 3),
        make_review_without_bonus(5, "C", "v", 3),
    ]
    brands_df = clean_meta(create_listings_df(spark, "ABC"), ["product_store"])
    examples_df = dashboard.select_example_reviews(
        reviews(spark, rows), brands_df, AS_OF
    )
    assert_same_rows(
        examples_df.select("example_rank", "review_text", "confidence_score", "badge"),
        [
            (1, "first", 4.0, "high"),
            (2, "text 3", 2.5, "medium"),
            (3, "text 4", 2.0, "low"),
        ],
    )


def test_dedup_key_with_product_keeps_same_text_on_both_products(spark, catalog):
    rows = [
        make_review_without_bonus(1, "A", "u", 5, text="same"),
        make_review_without_bonus(2, "B", "u", 3, text="same"),
    ]
    assert_same_rows(
        scenarios.compute_dedup_key_impact(reviews(spark, rows), catalog, AS_OF),
        [("A", 1, 4.0, 1.0, 1, 4.0, 1.0), ("B", 1, 2.0, 0.5, None, None, None)],
    )


def test_scores_with_users_excluded(spark, catalog):
    rows = [
        make_review_without_bonus(1, "A", "ring", 5),
        make_review_without_bonus(2, "A", None, 3),
        make_review_without_bonus(3, "B", "ring", 5),
    ]
    excluded_df = create_df(spark, "user_id string", [("ring",)])
    assert_same_rows(
        scenarios.compare_scores_without_users(
            reviews(spark, rows), catalog, excluded_df, AS_OF
        ),
        [("A", 2, 3.0, 0.0, 2.0, 0.5, 1), ("B", 1, 4.0, 1.0, None, None, 1)],
    )


def test_excluding_burst_reviews_does_not_restore_their_duplicates(spark, catalog):
    rows = [make_review_without_bonus(n, "AB"[n // 5], f"u{n}", 5) for n in range(10)]
    rows += [make_review_without_bonus(10, "A", "v", 2, timestamp=None)]
    rows += [make_review_without_bonus(11, "A", "u0", 5, text="text 0", timestamp=None)]
    assert_same_rows(
        scenarios.compare_scores_without_bursts(reviews(spark, rows), catalog, AS_OF),
        [("A", 6, 4.5, 4.5, 1.0, 0.25, 5, 1), ("B", 5, 5.0, 5.0, None, None, 5, 1)],
    )


def test_backtest_evaluates_only_reviews_received_after_cutoff(spark, catalog):
    early = {"received_at": datetime(2024, 1, 1)}
    rows = [
        make_review_without_bonus(n, "A", f"u{n}", 5, **early) for n in range(5)
    ] + [make_review_without_bonus(5, "B", "u", 3, **early)]
    rows += [
        make_review_without_bonus(6, "A", "x", 4),
        make_review_without_bonus(7, "A", "y", 3),
        make_review_without_bonus(8, "C", "x", 1),
    ]
    cutoff_dates = [date(2024, 1, 1), date(2025, 1, 1)]
    assert_same_rows(
        scenarios.backtest(reviews(spark, rows), catalog, cutoff_dates),
        [(cutoff_dates[0], 4, 1, 1, 1.5, 1.5), (cutoff_dates[0], 0, 1, 0, None, None)],
    )
