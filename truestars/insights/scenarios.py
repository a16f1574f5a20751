"""What-if scoring: as of earlier dates, with another dedup key, or with some reviews excluded."""

import math
from collections.abc import Sequence
from datetime import date, datetime, time
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    floor,
    inline,
    least,
    lit,
    min_by,
    struct,
    timestamp_micros,
    when,
    zeroifnull,
)

from truestars.columns import PRODUCT, REVIEW_SEQ, USER
from truestars.functions.numbers import round_for_stability
from truestars.functions.times import epoch_micros, utc_day
from truestars.insights.timeline import daily_bursts, add_burst_flag
from truestars.operators.dedup import keep_first
from truestars.operators.features import FEATURE_INPUTS, AsOf
from truestars.operators.products import score_deduplicated_reviews
from truestars.operators.quantiles import group_medians
from truestars.operators.reviews import (
    DEDUP_KEY,
    TEXT_DIGEST,
    deduplicate_reviews,
    cast_reviews,
    with_dedup_key,
)
from truestars.operators.scoring import SCORE_COLUMNS
from truestars.operators.skew import salted_join
from truestars.rules import DEFAULT_RULES, ScoringRules
from truestars.sources.workspace import materialize, stage

_COMPARISON_COLUMNS = ("review_count", *SCORE_COLUMNS)


def compute_scores_as_of_dates(
    reviews: DataFrame,
    catalog: DataFrame,
    dates: Sequence[date],
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute scores at the start of each UTC `as_of_date` from the reviews received by then."""
    return _score_by_date(_deduplicate_as_of_dates(reviews, dates), catalog, rules)


def backtest(
    reviews: DataFrame,
    catalog: DataFrame,
    dates: Sequence[date],
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Measure later rating drift per one-point reliability band, for each date except the last.

    A product's drift is the absolute difference between its mean rating and the mean of the
    reviews it received from then until the next date. Products missing either mean are included
    in `product_count` but not in `followed_count` or the drift statistics.
    """
    deduped = stage(_deduplicate_as_of_dates(reviews, dates))
    scored = _score_by_date(
        deduped.filter(col("as_of") < _utc_midnight(max(dates))), catalog, rules
    )
    later_ratings = (
        deduped.dropna(subset=["arrived_after", PRODUCT])
        .groupBy(utc_day("arrived_after").alias("as_of_date"), PRODUCT)
        .agg(avg("user_rating").alias("later_rating"))
    )
    top_band = math.ceil(rules.max_score) - 1
    keys = ["as_of_date", "reliability_band"]
    drifts = stage(
        scored.join(later_ratings, ["as_of_date", PRODUCT], "left").select(
            "as_of_date",
            least(floor(round_for_stability("reliability_score")), lit(top_band)).alias(
                keys[1]
            ),
            F.abs(col("later_rating") - col("avg_rating")).alias("drift"),
        )
    )
    band_stats = drifts.groupBy(*keys).agg(
        count("*").alias("product_count"),
        count("drift").alias("followed_count"),
        avg("drift").alias("avg_drift"),
    )
    return band_stats.join(
        group_medians(drifts, keys, "drift", "median_drift"), keys, "left"
    )


def _utc_midnight(day: date) -> Column:
    return timestamp_micros(lit(epoch_micros(datetime.combine(day, time()))))


def _deduplicate_as_of_dates(reviews: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Deduplicate reviews at each `as_of`; `arrived_after` is the prior date if received since.

    The reviews are read and shuffled once: a single aggregation selects the first review of
    each duplicate group for every date.
    """
    keyed, group_keys = with_dedup_key(cast_reviews(reviews))
    first_per_date = []
    cutoffs = [_utc_midnight(day) for day in sorted(set(dates))]
    for prev_as_of, as_of in pairwise([lit(None).cast("timestamp"), *cutoffs]):
        eligible_seq = when(col("received_at") <= as_of, col(REVIEW_SEQ))
        arrived_after = when(col("received_at") > prev_as_of, prev_as_of).alias(
            "arrived_after"
        )
        first_per_date.append(
            min_by(
                struct(as_of.alias("as_of"), arrived_after, *FEATURE_INPUTS),
                eligible_seq,
            )
        )
    groups = keyed.groupBy(*group_keys).agg(array(*first_per_date).alias("survivors"))
    return groups.select(inline("survivors")).dropna(subset="as_of")


def _score_by_date(
    deduped: DataFrame, catalog: DataFrame, rules: ScoringRules
) -> DataFrame:
    scored = score_deduplicated_reviews(
        deduped, catalog, col("as_of"), rules, by=["as_of"]
    )
    return scored.select(
        utc_day("as_of").alias("as_of_date"), *scored.drop("as_of").columns
    )


def with_previous_confidence(history: DataFrame, months: int = 12) -> DataFrame:
    """Add each product's confidence score from `months` before its `as_of_date`, if available."""
    previous = history.select(
        add_months("as_of_date", months).alias("as_of_date"),
        PRODUCT,
        col("confidence_score").alias("previous_confidence"),
    )
    return history.join(previous, ["as_of_date", PRODUCT], "left")


def _join_scores_for_comparison(
    scored: DataFrame, other: DataFrame, prefix: str
) -> DataFrame:
    renamed = other.select(
        PRODUCT, *[col(name).alias(prefix + name) for name in _COMPARISON_COLUMNS]
    )
    return scored.select(PRODUCT, *_COMPARISON_COLUMNS).join(renamed, PRODUCT, "left")


def compute_dedup_key_impact(
    reviews: DataFrame,
    catalog: DataFrame,
    as_of: AsOf,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare scores with the product added to the dedup key against the `default_` scores.

    The default key retains a subset of the extended key's rows, so the texts are read only once.
    """
    deduped_per_product = materialize(
        deduplicate_reviews(
            reviews, [*FEATURE_INPUTS, TEXT_DIGEST], key=[*DEDUP_KEY, PRODUCT]
        )
    )
    deduped_globally = keep_first(deduped_per_product, REVIEW_SEQ, [TEXT_DIGEST, USER])
    return _join_scores_for_comparison(
        score_deduplicated_reviews(deduped_per_product, catalog, as_of, rules),
        score_deduplicated_reviews(deduped_globally, catalog, as_of, rules),
        "default_",
    )


def compare_scores_without_users(
    reviews: DataFrame,
    catalog: DataFrame,
    users: DataFrame,
    as_of: AsOf,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare scores with `new_` scores that exclude `users`, and count the `removed_reviews`.

    Duplicates never span users, so both scoring runs share one deduplication.
    """
    deduped = materialize(deduplicate_reviews(reviews, FEATURE_INPUTS))
    remaining = salted_join(
        deduped, users.select(USER), [USER], "left_anti", spread_by=[REVIEW_SEQ]
    )
    return _compare_scores_after_removal(deduped, remaining, catalog, as_of, rules)


def compare_scores_without_bursts(
    reviews: DataFrame,
    catalog: DataFrame,
    as_of: AsOf,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare scores with `new_` scores without bursts, adding `removed_reviews` and `burst_days`.

    Bursts are detected only once, and the duplicates of a removed review are not restored.
    """
    deduped = materialize(deduplicate_reviews(reviews, FEATURE_INPUTS))
    bursts = stage(daily_bursts(deduped).select(PRODUCT, "review_day"))
    remaining = add_burst_flag(deduped, bursts).filter(~col("in_burst"))
    burst_day_counts = bursts.groupBy(PRODUCT).agg(count("*").alias("burst_days"))
    comparison = _compare_scores_after_removal(
        deduped, remaining, catalog, as_of, rules
    )
    return comparison.join(burst_day_counts, PRODUCT, "left").fillna({"burst_days": 0})


def _compare_scores_after_removal(
    deduped: DataFrame,
    remaining: DataFrame,
    catalog: DataFrame,
    as_of: AsOf,
    rules: ScoringRules,
) -> DataFrame:
    comparison = _join_scores_for_comparison(
        score_deduplicated_reviews(deduped, catalog, as_of, rules),
        score_deduplicated_reviews(remaining, catalog, as_of, rules),
        "new_",
    )
    removed_count = col("review_count") - zeroifnull("new_review_count")
    return comparison.withColumn("removed_reviews", removed_count).drop(
        "new_review_count"
    )
