"""Per-product rating, time and reviewer features computed from flat review rows.

All features support partial aggregation, so rows for a hot product are combined map-side before
the shuffle. `add_list_features` applies the same formulas to reviews that are already nested.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    floor,
    lit,
    skewness,
    sqrt,
    stddev_pop,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from truestars.columns import PRODUCT, USER
from truestars.functions.numbers import sum_or_zero
from truestars.functions.times import DAY_MICROS, epoch_micros
from truestars.operators.columnwise import coerce_numbers
from truestars.operators.skew import HotKeys, salted_join
from truestars.rules import DEFAULT_RULES, ScoringRules

# The review columns that `product_features` reads.
FEATURE_INPUTS = (
    PRODUCT,
    USER,
    "user_rating",
    "date_reviewed",
    "verified_purchases",
    "helpful_votes",
)

# The feature and flag columns of a scored product, in output schema order.
FEATURE_COLUMNS = (
    "review_count",
    "verified_ratio",
    "avg_rating",
    "rating_std",
    "rating_skew",
    "rating_kurtosis",
    "rating_outlier",
    "helpful_outlier",
    "review_age_days",
    "recent_review_ratio",
    "review_velocity",
    "unique_users",
    "repeat_reviewer_ratio",
    "user_products_reviewed",
)

# Reference time for the features: a fixed datetime, or a timestamp column in the grouping keys.
AsOf = datetime | Column

_EPSILON = 1e-9


def rating_distribution_features(
    n: Column,
    rated: Column,
    constant: Column,
    deviation: Column,
    g1: Column,
    g2: Column,
) -> dict[str, Column]:
    """Return the standard deviation and bias-corrected skewness and excess kurtosis of ratings.

    `n` counts all ratings and `rated` the non-null ones. `g1` and `g2` are the population skewness
    and excess kurtosis. A single rating yields zeros. Otherwise, any null rating makes skewness
    and kurtosis NULL. Samples too small for bias correction use the population value.
    """
    n = n.cast("double")

    def snap_to_zero(value: Column) -> Column:
        return when((n <= 1) | (F.abs(value) < _EPSILON), 0.0).otherwise(value)

    def finalize_moment(value: Column) -> Column:
        return snap_to_zero(when(rated == n, when(constant, 0.0).otherwise(value)))

    skew = when(n <= 2, 0.0).otherwise(try_divide(g1 * sqrt(n * (n - 1)), n - 2))
    corrected_kurtosis = try_divide(((n + 1) * g2 + 6) * (n - 1), (n - 2) * (n - 3))
    kurtosis = when(n == 2, -2.0).when(n == 3, -1.5).otherwise(corrected_kurtosis)
    return {
        "rating_std": snap_to_zero(deviation),
        "rating_skew": finalize_moment(skew),
        "rating_kurtosis": finalize_moment(kurtosis),
    }


def _days_until(timestamp: Column | str, as_of: AsOf) -> Column:
    end = unix_micros(as_of) if isinstance(as_of, Column) else lit(epoch_micros(as_of))
    return (end - unix_micros(timestamp)) / DAY_MICROS


def is_recent(timestamp: Column | str, as_of: AsOf, rules: ScoringRules) -> Column:
    """Check whether `timestamp` is at most `recent_days` before `as_of`, or later than `as_of`."""
    return _days_until(timestamp, as_of) <= rules.recent_days


def review_velocity_features(
    first_review_ts: Column,
    recent_ratio: Column,
    count: Column,
    as_of: AsOf,
    rules: ScoringRules,
) -> dict[str, Column]:
    """Return age (full 24-hour days since the first review), recent review ratio and velocity."""
    age_days = floor(_days_until(first_review_ts, as_of))
    velocity = try_divide(count, age_days / rules.velocity_period_days)
    return {
        "review_age_days": age_days,
        "recent_review_ratio": recent_ratio,
        "review_velocity": when(age_days > 0, velocity),
    }


def reviewer_diversity_features(
    user_count: Column, repeat_user_count: Column
) -> dict[str, Column]:
    """Return the distinct reviewer count and the fraction of reviewers with multiple reviews."""
    return {
        "unique_users": user_count,
        "repeat_reviewer_ratio": zeroifnull(try_divide(repeat_user_count, user_count)),
        "user_products_reviewed": user_count,
    }


def rating_aggregates() -> dict[str, Column]:
    """Return aggregates for the mean, standard deviation, skewness and kurtosis of `user_rating`."""
    rating = col("user_rating")
    distribution_features = rating_distribution_features(
        n=F.count("*"),
        rated=F.count(rating),
        constant=F.min(rating) == F.max(rating),
        deviation=stddev_pop(rating),
        g1=skewness(rating),
        g2=F.kurtosis(rating),
    )
    return {"avg_rating": avg(rating), **distribution_features}


def vote_aggregates() -> dict[str, Column]:
    """Return the aggregate for the uncapped sum of `helpful_votes`."""
    return {"raw_votes": sum_or_zero("helpful_votes")}


def verified_aggregates() -> dict[str, Column]:
    """Return aggregates for the `verified_purchases` count and ratio; NULL counts as unverified."""
    verified_count = count_if("verified_purchases")
    return {
        "verified_purchases": verified_count,
        "verified_ratio": verified_count / F.count("*"),
    }


def time_aggregates(
    as_of: AsOf, rules: ScoringRules = DEFAULT_RULES
) -> dict[str, Column]:
    """Return aggregates over `date_reviewed` for age, recent review ratio and velocity."""
    recent_count = count_if(is_recent("date_reviewed", as_of, rules))
    return review_velocity_features(
        F.min("date_reviewed"), recent_count / F.count("*"), F.count("*"), as_of, rules
    )


def aggregate_by_product(
    reviews: DataFrame, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Compute `review_count` and the given aggregates for each non-null product key."""
    grouped = reviews.filter(col(PRODUCT).isNotNull()).groupBy(*by, PRODUCT)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return grouped.agg(F.count("*").alias("review_count"), *agg_exprs)


def aggregate_by_product_with_reviewers(
    reviews: DataFrame, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Extend `aggregate_by_product` with exact reviewer diversity features.

    Null users count as a single reviewer and never as a repeat reviewer.
    """
    per_user = (
        reviews.filter(col(PRODUCT).isNotNull()).groupBy(*by, PRODUCT, USER).count()
    )
    repeat_user_count = count_if((col("count") > 1) & col(USER).isNotNull())
    exprs = reviewer_diversity_features(F.count("*"), repeat_user_count)
    diversity = per_user.groupBy(*by, PRODUCT).agg(
        *[exprs[name].alias(name) for name in exprs]
    )
    # Both sides are already partitioned by product, so the sort-merge join needs no extra shuffle.
    return aggregate_by_product(reviews, by, **aggregates).join(
        diversity.hint("merge"), [*by, PRODUCT]
    )


def product_features(
    reviews: DataFrame,
    as_of: AsOf,
    rules: ScoringRules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute all features based on a product's own reviews, plus `raw_votes` if votes exist."""
    aggregates = (
        verified_aggregates() | rating_aggregates() | time_aggregates(as_of, rules)
    )
    if "helpful_votes" in reviews.columns:
        aggregates |= vote_aggregates()
    return aggregate_by_product_with_reviewers(reviews, by, **aggregates)


def attach_product_stats(
    reviews: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add the product's `review_count` and `avg_rating` to each review, keeping existing columns.

    Reviews with a null product key get nulls. Uses an aggregate and a join instead of a window,
    which would send all reviews of a hot product to a single task.
    """
    reviews = coerce_numbers(reviews, ["user_rating"])
    aggregates = (
        {"avg_rating": avg("user_rating")} if "user_rating" in reviews.columns else {}
    )
    stats = aggregate_by_product(reviews, **aggregates)
    added_cols = [name for name in stats.columns if name not in reviews.columns]
    lookup = stats.select(PRODUCT, *added_cols)
    joined = salted_join(reviews, lookup, [PRODUCT], "left", hot=hot_keys)
    return joined.select(*reviews.columns, *added_cols)
