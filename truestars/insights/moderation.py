"""Prioritize reviews for moderation using abuse signals and past moderator verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc_nulls_last,
    greatest,
    isnotnull,
    isnull,
    lit,
    try_divide,
)

from truestars.columns import PRODUCT, REVIEW_SEQ, USER
from truestars.insights.content import review_quality
from truestars.insights.timeline import daily_bursts, add_burst_flag
from truestars.operators.ordered import with_preceding_aggregates
from truestars.operators.skew import salted_join, find_hot_keys
from truestars.sources.workspace import stage

ABUSE_SIGNALS = [
    "in_burst",
    "by_ring",
    "is_duplicate",
    "is_inconsistent",
    "is_unverified",
]


def compute_abuse_signals(
    reviews: DataFrame, lexicon: DataFrame, ring_members: DataFrame
) -> DataFrame:
    """Compute the five non-null `ABUSE_SIGNALS` flags for each deduplicated review."""
    quality = stage(
        review_quality(reviews, lexicon, ["date_reviewed", "verified_purchases"])
    )
    burst_flagged = add_burst_flag(quality, daily_bursts(quality))
    members = ring_members.select(USER, lit(True).alias("by_ring"))
    hot_keys = find_hot_keys(quality, [USER])
    joined = salted_join(
        burst_flagged, members, [USER], "left", spread_by=[REVIEW_SEQ], hot=hot_keys
    )
    signal_exprs = {
        "by_ring": isnotnull("by_ring"),
        "is_inconsistent": col("is_consistent").eqNullSafe(False),
        "is_unverified": ~col("verified_purchases").eqNullSafe(True),
    }
    return joined.withColumns(signal_exprs).select(
        REVIEW_SEQ, PRODUCT, USER, *ABUSE_SIGNALS
    )


def build_moderation_queue(signals: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add each review's verdict, the `abuse_rate` of its signal combination, and its queue rank.

    Only undecided reviews with at least one signal are ranked, by descending rate with nulls last.
    """
    labeled = stage(
        signals.join(verdicts.select(REVIEW_SEQ, "is_abusive"), REVIEW_SEQ, "left")
    )
    rates = labeled.groupBy(ABUSE_SIGNALS).agg(
        count("is_abusive").alias("decided_count"),
        try_divide(count_if("is_abusive"), count("is_abusive")).alias("abuse_rate"),
    )
    # Safe to broadcast: five boolean signals have at most 32 combinations.
    with_rates = labeled.join(broadcast(rates), ABUSE_SIGNALS)
    is_pending = isnull("is_abusive") & greatest(*ABUSE_SIGNALS)
    order_by = [desc_nulls_last("abuse_rate"), REVIEW_SEQ]
    queue = with_preceding_aggregates(
        with_rates.filter(is_pending), [], order_by, {"ahead": lit(1)}
    )
    return queue.unionByName(
        with_rates.filter(~is_pending), allowMissingColumns=True
    ).select(
        *labeled.columns,
        "decided_count",
        "abuse_rate",
        (col("ahead") + 1).alias("queue_rank")
    )
