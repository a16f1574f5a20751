"""Confidence and reliability score formulas.

Confidence is a product's mean rating, plus bonuses for signs of authentic reviews and minus
penalties for signs of manipulation. Reliability is confidence discounted for unreliable evidence.
"""

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, log1p, when

from truestars.columns import PRODUCT, require_columns
from truestars.functions.lists import collapse_to_int, collapse_to_sum
from truestars.functions.numbers import clip, finite_or_null
from truestars.operators.columnwise import map_columns
from truestars.operators.features import attach_product_stats
from truestars.operators.skew import HotKeys
from truestars.rules import DEFAULT_RULES, ScoringRules

SCORE_COLUMNS = ("confidence_score", "reliability_score")
OUTLIER_FLAGS = ("rating_outlier", "helpful_outlier")
REQUIRED_FEATURES = (
    "review_count",
    "unique_users",
    "verified_ratio",
    "review_age_days",
    *OUTLIER_FLAGS,
)

GAINS = (
    "base",
    "helpful_bonus",
    "verified_bonus",
    "diversity_reward",
    "verified_reward",
    "longevity_reward",
)
PENALTIES = ("low_volume_penalty", "repeat_penalty", "burst_penalty", "outlier_penalty")


def confidence_terms(
    columns: Collection[str], rules: ScoringRules = DEFAULT_RULES
) -> dict[str, Column]:
    """Build the `GAINS` and `PENALTIES` expressions for `columns`, with penalties as positives.

    Missing optional features default to 0, and comparisons with null are treated as false.
    """

    def feature_or_zero(name: str) -> Column:
        return finite_or_null(name) if name in columns else lit(0.0)

    def points_if(condition: Column, points: float) -> Column:
        return when(condition, float(points)).otherwise(0.0)

    def compute_bonus(name: str, weight: float) -> Column:
        return weight * log1p(greatest(feature_or_zero(name), lit(0)))

    is_burst = (
        feature_or_zero("recent_review_ratio") > rules.burst_above_recent_ratio
    ) & (feature_or_zero("review_velocity") > rules.burst_above_velocity)
    is_diverse = col("unique_users") > rules.diverse_above_users
    is_verified = finite_or_null("verified_ratio") > rules.verified_above_ratio
    is_established = finite_or_null("review_age_days") > rules.established_after_days
    is_low_volume = col("review_count") < rules.low_volume_below
    outlier_penalties = [
        points_if(col(flag), rules.outlier_penalty) for flag in OUTLIER_FLAGS
    ]
    return {
        "base": coalesce(finite_or_null("avg_rating"), lit(0.0)),
        "helpful_bonus": compute_bonus("helpful_votes", rules.helpful_weight),
        "verified_bonus": compute_bonus("verified_purchases", rules.verified_weight),
        "diversity_reward": points_if(is_diverse, rules.reward),
        "verified_reward": points_if(is_verified, rules.reward),
        "longevity_reward": points_if(is_established, rules.reward),
        "low_volume_penalty": points_if(is_low_volume, rules.low_volume_penalty),
        "repeat_penalty": rules.repeat_weight
        * feature_or_zero("repeat_reviewer_ratio"),
        "burst_penalty": points_if(is_burst, rules.burst_penalty),
        "outlier_penalty": reduce(operator.add, outlier_penalties),
    }


def prepare_score_inputs(df: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Validate the required columns and normalize the remaining inputs for scoring.

    Votes and verified flags, whether arrays or scalars, are converted to totals. Review-level rows
    without `avg_rating` get their product's mean `user_rating`.
    """
    needs_avg_rating = "avg_rating" not in df.columns and "user_rating" in df.columns
    required_cols = [PRODUCT if needs_avg_rating else "avg_rating", *REQUIRED_FEATURES]
    require_columns(df, required_cols, "the table to score")
    if needs_avg_rating:
        df = attach_product_stats(df, hot_keys)
    df = map_columns(df, ["helpful_votes"], collapse_to_sum)
    return map_columns(df, ["verified_purchases"], collapse_to_int)


def with_confidence(
    df: DataFrame, rules: ScoringRules = DEFAULT_RULES, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add `confidence_score`: the gains minus the penalties, clipped to 0-5."""
    df = prepare_score_inputs(df, hot_keys)
    terms = confidence_terms(df.columns, rules)
    gains = reduce(operator.add, [terms[name] for name in GAINS])
    total = reduce(operator.sub, [terms[name] for name in PENALTIES], gains)
    clipped = clip(col("confidence_score"), 0.0, rules.max_score)
    return df.withColumn("confidence_score", total).withColumn(
        "confidence_score", clipped
    )


def reliability_rule(
    columns: Collection[str], rules: ScoringRules = DEFAULT_RULES
) -> Column:
    """Return the first matching rule: `single_review`, `outlier`, `few_reviewers` or `scaled`."""

    def feature_or_null(name: str) -> Column:
        return col(name) if name in columns else lit(None)

    is_outlier = reduce(
        operator.or_, [feature_or_null(flag).cast("boolean") for flag in OUTLIER_FLAGS]
    )
    return (
        when(feature_or_null("review_count") == 1, "single_review")
        .when(is_outlier, "outlier")
        .when(
            feature_or_null("unique_users") < rules.few_reviewers_below, "few_reviewers"
        )
        .otherwise("scaled")
    )


def with_reliability(df: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Add `reliability_score`, which is 0 for a table without `confidence_score`.

    Products with a single review have their confidence scaled by a fixed factor, even if they are
    outliers. Otherwise, outliers and products with too few reviewers get 0, and the rest are
    discounted by their repeat reviewer ratio. Rules whose input column is missing are skipped.
    """
    if "confidence_score" not in df.columns:
        return df.withColumn("reliability_score", lit(0.0))
    has_ratio = "repeat_reviewer_ratio" in df.columns
    discount = (
        clip(finite_or_null("repeat_reviewer_ratio"), 0.0, 1.0)
        if has_ratio
        else lit(0.0)
    )
    rule = reliability_rule(df.columns, rules)
    scale_factor = (
        when(rule == "single_review", rules.single_review_share)
        .when(rule == "scaled", 1 - discount)
        .otherwise(0.0)
    )
    reliability = finite_or_null("confidence_score") * scale_factor
    return df.withColumn("reliability_score", clip(reliability, 0.0, rules.max_score))


def with_scores(
    df: DataFrame, rules: ScoringRules = DEFAULT_RULES, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add `confidence_score` and `reliability_score`."""
    return with_reliability(with_confidence(df, rules, hot_keys), rules)


def confidence_breakdown(
    scored_df: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Add each confidence term and the matching `reliability_rule` to a scored table."""
    terms = confidence_terms(scored_df.columns, rules)
    rule = reliability_rule(scored_df.columns, rules)
    return scored_df.withColumns({**terms, "reliability_rule": rule})
