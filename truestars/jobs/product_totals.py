"""Incremental per-product aggregates, used to derive product features at any as-of time.

Inserted reviews count as +1 and superseded reviews as -1, so processing a batch does not rescan
the full history of a product with a billion reviews.
"""

import operator
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    when,
    zeroifnull,
)

from truestars.columns import DELETED, PRODUCT, REVIEW_SEQ, USER
from truestars.functions.numbers import sum_or_zero
from truestars.functions.times import DAY_MICROS, epoch_micros
from truestars.operators.features import (
    rating_distribution_features,
    review_velocity_features,
    reviewer_diversity_features,
)
from truestars.rules import ScoringRules
from truestars.sources.upserts import BucketedTable
from truestars.sources.workspace import stage

# Review time in epoch microseconds. Filtering on it enables data skipping in files sorted by it.
MICROS = "written_micros"

_RATING = "user_rating"
_KEY = [PRODUCT, _RATING]
_SUM_COLUMNS = ("reviews", "verified", "votes", "users", "repeaters")

# Output column -> (source column in the deduplicated reviews, min or max aggregate function).
_MIN_MAX_AGGREGATES = {
    "first_micros": (MICROS, F.min),
    "first_review_seq": (REVIEW_SEQ, F.min),
    "last_review_seq": (REVIEW_SEQ, F.max),
}


class ProductTotals:
    """Sums and min/max values by product and rating of deduplicated, user-bucketed `reviews`."""

    def __init__(self, path: str, reviews: BucketedTable):
        metrics = [
            lit(0).cast("long").alias(name)
            for name in (*_SUM_COLUMNS, *_MIN_MAX_AGGREGATES)
        ]
        self._kept = reviews
        self._table = BucketedTable(
            path, reviews.read().select(*_KEY, *metrics), [PRODUCT]
        )

    def apply(self, step: str, changes: DataFrame) -> None:
        """Add inserts and subtract deletes for the `changes` just applied to the reviews table."""
        changes = changes.dropna(subset=PRODUCT)
        sign = when(col(DELETED), -1).otherwise(1)
        is_deleted = col(DELETED)
        signed = changes.select(
            *_KEY,
            USER,
            sign.alias("reviews"),
            when(col("verified_purchases"), sign).alias("verified"),
            (sign * col("helpful_votes")).alias("votes"),
            *[
                when(~is_deleted, col(source)).alias(name)
                for name, (source, _) in _MIN_MAX_AGGREGATES.items()
            ],
            *[
                when(is_deleted, col(source)).alias(f"lost_{source}")
                for source in (MICROS, REVIEW_SEQ)
            ],
        )

        def merge_deltas(existing: DataFrame) -> DataFrame:
            combined = existing.unionByName(signed, allowMissingColumns=True)
            combined = combined.unionByName(
                self._reviewer_changes(signed), allowMissingColumns=True
            )
            stale_checks = [
                agg_fn(f"lost_{source}") == agg_fn(name)
                for name, (source, agg_fn) in _MIN_MAX_AGGREGATES.items()
            ]
            totals = combined.groupBy(_KEY).agg(
                *[sum_or_zero(name).alias(name) for name in _SUM_COLUMNS],
                *[
                    agg_fn(name).alias(name)
                    for name, (_, agg_fn) in _MIN_MAX_AGGREGATES.items()
                ],
                reduce(operator.or_, stale_checks).alias("is_stale"),
            )
            has_nonzero_sum = reduce(
                operator.or_, [col(name) != 0 for name in _SUM_COLUMNS]
            )
            return self._with_fresh_extremes(stage(totals.filter(has_nonzero_sum)))

        self._table.revise(step, changes.select(PRODUCT), merge_deltas)

    def features(self, as_of: datetime, rules: ScoringRules) -> DataFrame:
        """Return the same result as `product_features`, scanning only the recent reviews."""
        cutoff = epoch_micros(as_of) - rules.recent_days * DAY_MICROS
        recent_counts = (
            self._kept.read().filter(col(MICROS) >= cutoff).groupBy(PRODUCT).count()
        )
        count = col("review_count")
        first_review_at = timestamp_micros("first_micros")
        velocity = review_velocity_features(
            first_review_at, zeroifnull("count") / count, count, as_of, rules
        )
        base_features = _product_features(self._table.read())
        return (
            base_features.join(recent_counts, PRODUCT, "left")
            .withColumns(velocity)
            .drop("count", "first_micros")
        )

    def positions(self) -> DataFrame:
        """Return each product's `first_review_seq` and `last_review_seq` after deduplication."""
        aggregates = [
            agg_fn(name).alias(name)
            for name, (_, agg_fn) in _MIN_MAX_AGGREGATES.items()
        ]
        return self._table.read().groupBy(PRODUCT).agg(*aggregates).drop("first_micros")

    def _reviewer_changes(self, signed: DataFrame) -> DataFrame:
        """Return +1/-1 deltas for each product's distinct and repeat reviewer counts."""
        keys = [PRODUCT, USER]
        current_reviews = self._kept.around(signed.select(keys)).select(keys)
        counts = (
            signed.select(*keys, "reviews")
            .unionByName(
                current_reviews.withColumn("now", lit(1)), allowMissingColumns=True
            )
            .groupBy(keys)
            .agg(sum_or_zero("now").alias("now"), sum_or_zero("reviews").alias("added"))
            .filter(col("added") != 0)
        )

        def get_crossing_delta(threshold: int) -> Column:
            previous_count = col("now") - col("added")
            return (col("now") > threshold).cast("int") - (
                previous_count > threshold
            ).cast("int")

        repeat_delta = when(isnotnull(USER), get_crossing_delta(1))
        return counts.select(
            PRODUCT,
            get_crossing_delta(0).alias("users"),
            repeat_delta.alias("repeaters"),
        )

    def _with_fresh_extremes(self, totals: DataFrame) -> DataFrame:
        """Recompute the few min/max values invalidated by deletes, as they cannot be subtracted."""
        columns = [*_KEY, *_SUM_COLUMNS, *_MIN_MAX_AGGREGATES]
        stale = totals.filter("is_stale")
        if stale.isEmpty():
            return totals.select(columns)
        remaining = self._kept.around(stale.select(_KEY)).groupBy(_KEY)
        recomputed = remaining.agg(
            *[
                agg_fn(source).alias(name)
                for name, (source, agg_fn) in _MIN_MAX_AGGREGATES.items()
            ]
        )
        join_key = struct(*_KEY).alias("key")
        refreshed = stale.select(join_key, *_KEY, *_SUM_COLUMNS).join(
            recomputed.select(join_key, *_MIN_MAX_AGGREGATES), "key", "left"
        )
        valid = totals.filter(~col("is_stale").eqNullSafe(True))
        return valid.select(columns).unionByName(refreshed.select(columns))


def _product_features(rating_totals: DataFrame) -> DataFrame:
    """Compute each product's totals and moments from its few per-rating rows."""
    rating, count = col(_RATING), F.sum("reviews")
    rated_count = F.sum(when(rating.isNotNull(), col("reviews")))
    product_window = Window.partitionBy(PRODUCT)
    mean = F.sum(rating * col("reviews")).over(product_window) / rated_count.over(
        product_window
    )
    deviation = rating - col("mean")
    m2, m3, m4 = (
        F.sum(deviation**power * col("reviews")) / rated_count for power in (2, 3, 4)
    )
    distribution_features = rating_distribution_features(
        n=count,
        rated=zeroifnull(rated_count),
        constant=F.count(rating) == 1,
        deviation=sqrt(m2),
        g1=try_divide(m3, m2**1.5),
        g2=try_divide(m4, m2**2) - 3,
    )
    aggregates = {
        "review_count": count,
        "verified_purchases": F.sum("verified"),
        "verified_ratio": F.sum("verified") / count,
        "raw_votes": F.sum("votes"),
        "avg_rating": F.max("mean"),
        "first_micros": F.min("first_micros"),
        **distribution_features,
        **reviewer_diversity_features(F.sum("users"), F.sum("repeaters")),
    }
    groups = rating_totals.withColumn("mean", mean).groupBy(PRODUCT)
    return groups.agg(*[value.alias(name) for name, value in aggregates.items()])
