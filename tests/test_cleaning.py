"""Tests for deduplication, roll-ups, refinement and merging."""

import math

import pytest

from tests.builders import create_listings_df, make_review, reviews, create_df
from tests.compare import assert_same_rows
from truestars.columns import MissingColumnsError
from truestars.operators.listings import aggregate_meta, clean_meta, ensure_meta_schema
from truestars.operators.merging import merge_reviews_meta
from truestars.operators.nesting import roll_up_listings, roll_up_reviews
from truestars.operators.refinement import refine
from truestars.operators.reviews import clean_reviews, cast_reviews
from truestars.operators.stages import clean_products


def test_deduplication_compares_untrimmed_text_and_treats_null_as_empty(spark):
    texts = [None, "", "ok", "ok ", "OK", "ok"]
    rows = [
        make_review(seq, f"P{seq}", None, text=text) for seq, text in enumerate(texts)
    ]
    deduplicated_df = clean_reviews(reviews(spark, rows[::-1]).repartition(3))
    assert_same_rows(
        deduplicated_df.select("review_seq", "review_text"),
        [(0, ""), (2, "ok"), (3, "ok"), (4, "OK")],
    )


def test_deduplication_key_is_configurable(spark):
    reviews_df = reviews(
        spark, [make_review(1, "A"), make_review(2, "A"), make_review(3, "B")]
    )
    deduplicated_df = clean_reviews(reviews_df, key=["user_id", "parent_asin"])
    assert_same_rows(deduplicated_df.select("review_seq"), [(1,), (3,)])


def test_error_lists_all_missing_review_columns(spark):
    with pytest.raises(MissingColumnsError) as error:
        clean_reviews(reviews(spark, []).drop("user_id", "rating"))
    assert error.value.missing == ["user_id", "user_rating"]


def test_cast_reviews_is_idempotent(spark):
    edge_case_review = make_review(
        2, rating=float("nan"), text=None, images=None, timestamp=-1
    )
    typed_df = cast_reviews(reviews(spark, [make_review(1), edge_case_review]))
    assert_same_rows(cast_reviews(typed_df), typed_df)


def test_aliases_match_title_cased_names_without_chaining(spark):
    stores = [" loreal paris ", "LOREAL", "o'neil 3m", None, " "]
    meta_df = create_listings_df(
        spark, [{"parent_asin": str(i), "store": s} for i, s in enumerate(stores)]
    )
    brands = ["L'Oreal", "Loreal", "O'Neil 3M", "Unknown Brand", ""]
    assert_same_rows(clean_meta(meta_df, ["product_store"]), list(zip("01234", brands)))

    chained_aliases = {"Loreal Paris": "Loreal", "Loreal": "Other"}
    brands[:2] = ["Loreal", "Other"]
    assert_same_rows(
        clean_meta(meta_df, ["product_store"], chained_aliases),
        list(zip("01234", brands)),
    )


def test_ensure_meta_schema_adds_product_key_only_if_missing(spark):
    meta_df = create_listings_df(spark, "A")
    null_key_df = ensure_meta_schema(meta_df.drop("parent_asin"))
    assert_same_rows(ensure_meta_schema(meta_df).select("parent_asin"), [("A",)])
    assert_same_rows(null_key_df.select("parent_asin", "product_title"), [(None, None)])
    assert ensure_meta_schema(null_key_df).schema == null_key_df.schema


def test_roll_ups_preserve_order_and_nulls(spark):
    review_rows = [
        make_review(3, rating=3, text=" c ", helpful_vote=2),
        make_review(1, rating=5, text="a", helpful_vote=None),
        make_review(2, rating=None, text=None, helpful_vote=1),
        make_review(4, None),
    ]
    meta_rows = [
        {"parent_asin": "A", "price": "n/a", "features": ["a"]},
        {"parent_asin": "A", "price": "2", "store": "x"},
    ]
    pages_df = roll_up_reviews(reviews(spark, review_rows), page_size=2)
    assert_same_rows(
        pages_df.select(
            "parent_asin", "page_no", "user_rating", "review_text", "helpful_votes"
        ),
        [("A", 1, [5.0, None], ["a", ""], 3), ("A", 2, [3.0], ["c"], None)],
    )
    assert_same_rows(
        roll_up_listings(create_listings_df(spark, meta_rows), page_size=1),
        [
            ("A", 1, [["a"]], [[]], None, "x", 2.0, 0),
            ("A", 2, [[]], [[]], None, None, None, None),
        ],
    )
    aggregated_df = aggregate_meta(create_listings_df(spark, meta_rows))
    assert_same_rows(aggregated_df, [("A", None, [["a"], []], [[], []], "x", 2.0, 0)])


def test_refine_skips_rules_with_missing_columns(spark):
    assert refine(spark.range(1)).columns == ["id"]
    prices_df = refine(
        create_df(spark, "product_price string", [("9.5",), ("0",), ("n/a",), (None,)])
    )
    assert_same_rows(prices_df, [(9.5, False), (0.0, False), (0.0, True), (0.0, True)])

    counts_df = create_df(
        spark,
        "review_count long, verified_purchases long, avg_rating double",
        [(0, 0, None), (4, 9, 2.0), (5, 1, 5.0), (None, None, 4.0)],
    )
    assert_same_rows(
        refine(counts_df).select(
            "review_count", "low_volume_flag", "verified_ratio", "confidence_score"
        ),
        [
            (0, True, 0.0, None),
            (4, True, 1.0, 2 * math.log(5)),
            (5, False, 0.2, 5.0),
            (None, False, 0.0, None),
        ],
    )


def test_merge_defaults_to_left_join_and_supports_other_join_types(spark):
    reviews_df = reviews(
        spark, [make_review(1, "A"), make_review(2, "B"), make_review(3, None)]
    )

    def join_listings(products, **options):
        merged_df = merge_reviews_meta(
            reviews_df, create_listings_df(spark, products), **options
        )
        return merged_df.select("review_seq", "meta_seq")

    assert_same_rows(
        join_listings(["A", "A", None]), [(1, 0), (1, 1), (2, None), (3, None)]
    )
    assert_same_rows(join_listings(["A"], how="inner"), [(1, 0)])
    assert_same_rows(
        join_listings(["A", "C", None], how="right"), [(1, 0), (None, 1), (None, 2)]
    )
    assert_same_rows(
        join_listings(["C"], how="outer"), [(1, None), (2, None), (3, None), (None, 0)]
    )
    assert_same_rows(join_listings([]), [(1, None), (2, None), (3, None)])


@pytest.mark.parametrize("operator", [merge_reviews_meta, clean_products])
def test_missing_join_key_error_identifies_input(spark, operator):
    reviews_df = reviews(spark, [])
    meta_df = create_listings_df(spark, [])
    with pytest.raises(MissingColumnsError, match="reviews lacks .* parent_asin"):
        operator(reviews_df.drop("parent_asin"), meta_df)
    with pytest.raises(MissingColumnsError, match="metadata lacks .* parent_asin"):
        operator(reviews_df, meta_df.drop("parent_asin"))
