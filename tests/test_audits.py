"""Test ring detection, propagation, moderation and audits on small, hand-computed cases."""

from datetime import date, datetime

from tests.builders import HOUR_MS, to_epoch_millis, make_review, reviews, create_df
from tests.compare import assert_same_rows
from truestars.graph import propagation, rings
from truestars.insights import audit, moderation
from truestars.operators.brands import find_alias_candidates
from truestars.operators.reviews import cast_reviews

VERDICT_SCHEMA = "review_seq long, is_abusive boolean"


def test_ring_requires_three_members_but_not_a_clique(spark):
    pairs_df = create_df(spark, "user_a string, user_b string", ["ab", "bc", "xy"])
    assert_same_rows(
        rings.detect_rings(pairs_df),
        [("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 1)],
    )


def test_ring_target_requires_ratings_from_two_members(spark):
    ratings = [
        ("A", "a", 5),
        ("A", "b", 4),
        ("A", None, 2),
        ("B", "a", 5),
        ("B", "a", 5),
    ]
    ratings += [("C", "a", 1), ("C", "b", 1)]
    reviews_df = cast_reviews(
        reviews(spark, [make_review(0, p, u, rating=r) for p, u, r in ratings])
    )
    members_df = create_df(spark, "user_id string, ring_id string", ["aa", "ba"])
    assert_same_rows(
        rings.find_ring_targets(reviews_df, members_df),
        [("a", "A", 2, 2, 4.5, 1, 2.0, 2.5), ("a", "C", 2, 2, 1.0, 0, None, None)],
    )


def test_outlier_reviewer_loses_trust_and_is_downweighted(spark):
    rows = [
        make_review(n, "A", user, rating=r)
        for n, (user, r) in enumerate(zip("uvw", (5, 5, 2)))
    ]
    # After the first iteration, the mean is 4 and the trust scores are 1/2, 1/2 and 1/5.
    assert_same_rows(
        propagation.compute_trust_weighted_ratings(
            reviews(spark, rows), iterations=2
        ).drop("node_type"),
        [("A", 3, 4.5), ("u", 1, 0.8), ("v", 1, 0.8), ("w", 1, 1 / 7.25)],
    )


def test_suspicion_propagates_one_product_per_iteration(spark):
    rows = [
        make_review(1, "A", "u"),
        make_review(2, "A", "v"),
        make_review(3, "B", "v"),
    ]
    verdicts_df = create_df(spark, VERDICT_SCHEMA, [(1, True), (2, False), (3, None)])
    suspicion_df = propagation.propagate_suspicion(
        reviews(spark, rows), verdicts_df, iterations=1
    )
    assert_same_rows(
        suspicion_df.drop("node_type"),
        [("A", 0.5), ("B", 0.0), ("u", 0.575), ("v", 0.2125)],
    )


def test_moderation_queue_ranks_undecided_flagged_reviews_by_abuse_rate(spark):
    burst = [True, False]
    ring = [False, True]
    both = [True, True]
    neither = [False, False]
    signal_flags = [both, burst, ring, ring, neither, burst, burst, ring]
    schema = ", ".join(
        [
            "review_seq long",
            *(f"{signal} boolean" for signal in moderation.ABUSE_SIGNALS),
        ]
    )
    signals_df = create_df(
        spark,
        schema,
        [(n, *flags, False, False, False) for n, flags in enumerate(signal_flags)],
    )
    verdicts_df = create_df(
        spark, VERDICT_SCHEMA, [(2, None), (5, True), (6, False), (7, True), (99, True)]
    )
    queue_df = moderation.build_moderation_queue(signals_df, verdicts_df).filter(
        "review_seq < 6"
    )
    assert_same_rows(
        queue_df.select("review_seq", "decided_count", "abuse_rate", "queue_rank"),
        [
            (0, 0, None, 4),
            (1, 2, 0.5, 3),
            (2, 1, 1.0, 1),
            (3, 1, 1.0, 2),
            (4, 0, None, None),
            (5, 2, 0.5, None),
        ],
    )


def test_brand_alias_candidates_are_within_edit_distance_one(spark):
    names = ["Maple", "Maple", "Ma-Ple", "Ample", "Zebra", "Zebras", "Acme", "Acne"]
    assert_same_rows(
        find_alias_candidates(create_df(spark, "product_store string", zip(names))),
        [("Maple", "Ma-Ple", 0, 2, 1), ("Zebra", "Zebras", 1, 1, 1)],
    )


def test_row_is_late_only_when_delay_exceeds_one_week(spark):
    received_at = datetime(2024, 6, 30)
    timestamps = [
        to_epoch_millis(received_at.isoformat()) - hours * HOUR_MS
        for hours in (0, 168, 268, -1)
    ] + [None]
    rows = [make_review(0, timestamp=ts, received_at=received_at) for ts in timestamps]
    delays_df = audit.summarize_arrival_delays(reviews(spark, rows))
    assert_same_rows(delays_df, [(date(2024, 6, 1), 4, 1, 1, 168.0, 266.0)])


def test_rating_coverage_requires_positive_total(spark):
    reviews_df = reviews(spark, [make_review(0, product) for product in "AABD"])
    totals_df = create_df(
        spark, "parent_asin string, total_ratings long", zip("ABCD", (2, 0, 4, None))
    )
    assert_same_rows(
        audit.compute_rating_coverage(reviews_df, totals_df).drop("total_ratings"),
        [
            ("A", 2, 1.0, False),
            ("B", 1, None, True),
            ("C", 0, 0.0, False),
            ("D", 1, None, None),
        ],
    )
