"""Test text quality, sentiment and trust scores on synthetic reviews with hand-computed results."""

import pytest

from tests.builders import make_review, reviews, create_df
from tests.compare import assert_same_rows
from truestars.insights import content, sentiment
from truestars.sources.workspace import stage


@pytest.fixture(scope="module")
def said(spark):
    rows = [
        make_review(1, "A", "u", rating=5, text="Good good soap, <b>not</b> bad"),
        make_review(2, "B", "v", rating=1, text="GOOD GOOD SOAP NOT BAD!"),
        make_review(3, "A", "u", rating=3, text="it is what it is then"),
        make_review(4, "A", None, rating=5, text="bad and bad again"),
        make_review(5, "A", None, rating=4, text=None),
        make_review(6, "C", "w", rating=None, text="good"),
        make_review(7, "A", "w", rating=1, text="good"),
    ]
    return reviews(spark, rows)


@pytest.fixture(scope="module")
def lexicon(spark):
    return create_df(spark, "word string, polarity int", [("good", 2), ("bad", -3)])


@pytest.fixture(scope="module")
def quality(said, lexicon):
    return stage(content.review_quality(said, lexicon))


def test_flags_reviews_under_five_words_and_duplicates_by_normalized_text(quality):
    assert_same_rows(
        quality.drop("parent_asin", "user_id", "is_consistent"),
        [
            (1, 5, 4, 0.8, False, True),
            (2, 5, 4, 0.8, False, True),
            (3, 6, 4, 2 / 3, False, False),
            (4, 4, 3, 0.75, True, False),
            (5, 0, 0, 0.0, True, False),
            (6, 1, 1, 1.0, True, False),
        ],
    )


def test_short_and_duplicate_reviews_contribute_zero_to_content_score(quality):
    assert_same_rows(
        content.aggregate_product_quality(quality).filter("parent_asin = 'A'"),
        [("A", 4, 0.5, 0.25, 4.5, (0.8 + 2 / 3 + 0.75) / 4, 1 / 6)],
    )


def test_cross_user_duplicates_require_two_distinct_users(said):
    assert_same_rows(
        content.find_cross_user_duplicate_texts(said),
        [(1, "good good soap not bad", 2, 2, 2)],
    )


def test_compares_lexicon_sentiment_with_rating(said, lexicon):
    assert_same_rows(
        sentiment.compare_lexicon_sentiment(said, lexicon).drop("parent_asin"),
        [
            (1, 1, "positive", "positive", True),
            (2, 1, "positive", "negative", False),
            (3, 0, None, "neutral", None),
            (4, -6, "negative", "positive", False),
            (5, 0, None, "positive", None),
            (6, 2, "positive", None, None),
        ],
    )


def test_falls_back_to_join_when_lexicon_exceeds_inline_limit(said, lexicon):
    polarity_df = sentiment.with_polarity_sum(
        sentiment.with_words(said), lexicon, max_inline_words=1
    )
    expected = list(enumerate([1, 1, None, -6, None, 2, 2], 1))
    assert_same_rows(polarity_df.select("review_seq", "polarity_sum"), expected)


def test_label_consistency_ignores_ties_and_deduplicates_votes(spark, said):
    votes = [(1, "positive", "a")] * 2 + [(1, "negative", "b"), (3, " Neutral ", "a")]
    votes += [
        (4, "negative", "a"),
        (5, "neutral", "a"),
        (6, "positive", "a"),
        (7, "positive", "a"),
    ]
    labels_df = create_df(
        spark, "review_seq long, label string, annotator string", votes
    )
    assert_same_rows(
        sentiment.compute_label_consistency(said, labels_df), [("A", 3, 1, 1, 1 / 3)]
    )


@pytest.mark.parametrize("scale", [1, 10])
def test_trust_scores_are_invariant_to_weight_scaling(quality, scale):
    weights = content.TrustWeights(
        diversity=scale, content=3 * scale, consistency=4 * scale
    )
    assert_same_rows(
        content.compute_trust_scores(quality, "parent_asin", weights),
        [
            ("A", 4, 0.5, 1 / 6, 0.5, 3 / 8),
            ("B", 1, 1.0, 0.0, 0.0, 1 / 8),
            ("C", 1, 1.0, 0.0, None, 1 / 4),
        ],
    )


def test_brand_trust_aggregates_reviews_across_products(spark, said, lexicon):
    brands_df = create_df(
        spark, "parent_asin string, product_store string", zip("AB", ["Acme"] * 2)
    )
    assert_same_rows(
        content.compute_brand_trust(said, brands_df, lexicon),
        [("Acme", 5, 0.6, 2 / 15, 1 / 3, 16 / 45)],
    )
