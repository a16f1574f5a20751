"""Time-series analysis of product reviews: bursts, peaks, rating shifts and running means.

All functions take deduplicated reviews. Window functions run only over daily or monthly
aggregates, which bounds partition size. Finer-grained calculations use running totals that
distribute a product's rows across tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_distinct,
    count_if,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    struct,
    timestamp_millis,
    try_divide,
    unix_date,
    unix_micros,
    unix_millis,
    zeroifnull,
)

from truestars.columns import PRODUCT, REVIEW_SEQ, USER
from truestars.functions.numbers import round_for_stability
from truestars.functions.times import HOUR_MS, utc_day, utc_month
from truestars.operators.ordered import with_preceding_aggregates
from truestars.operators.scoring import SCORE_COLUMNS
from truestars.operators.skew import salted_join, find_hot_keys


def daily_bursts(
    deduped: DataFrame, baseline_days: int = 28, min_reviews: int = 5, factor: int = 3
) -> DataFrame:
    """Find days when a product's review count exceeds `factor` times its trailing daily mean."""
    daily_counts = (
        deduped.dropna(subset=[PRODUCT, "date_reviewed"])
        .groupBy(PRODUCT, utc_day("date_reviewed").alias("review_day"))
        .agg(
            F.count("*").alias("review_count"),
            count_distinct(USER).alias("user_count"),
            (F.count("*") - count_if("verified_purchases")).alias("unverified_count"),
        )
    )
    day_window = Window.partitionBy(PRODUCT).orderBy(unix_date("review_day"))
    prior_count = zeroifnull(
        F.sum("review_count").over(day_window.rangeBetween(-baseline_days, -1))
    )
    count = col("review_count")
    return (
        daily_counts.withColumn("preceding", prior_count)
        .filter(
            (count >= min_reviews) & (count * baseline_days > col("preceding") * factor)
        )
        .withColumn("baseline", col("preceding") / baseline_days)
        .select(
            PRODUCT,
            "review_day",
            "review_count",
            "baseline",
            "user_count",
            "unverified_count",
        )
    )


def add_burst_flag(deduped: DataFrame, bursts: DataFrame) -> DataFrame:
    """Add `in_burst`, true when a review's product and UTC day appear in `daily_bursts` output."""
    join_keys = [PRODUCT, "review_day"]
    reviews_with_day = deduped.withColumn("review_day", utc_day("date_reviewed"))
    burst_flags = bursts.select(*join_keys, lit(True).alias("in_burst"))
    flagged = salted_join(
        reviews_with_day, burst_flags, join_keys, "left", spread_by=[REVIEW_SEQ]
    )
    return flagged.select(*deduped.columns, isnotnull("in_burst").alias("in_burst"))


def find_peak_windows(deduped: DataFrame, hours: int = 168) -> DataFrame:
    """Find each product's window of `hours` with the most reviews, taking the earliest on a tie.

    Windows start at a review. In this sweep-line algorithm, each review enters and exits the
    sliding window once. The running total just before a review's exit event is the review count
    of the window starting at that review.
    """
    timestamp_counts = (
        deduped.dropna(subset=[PRODUCT, "date_reviewed"])
        .groupBy(PRODUCT, unix_millis("date_reviewed").alias("start"))
        .agg(F.count("*").alias("reviews"))
    )
    start = col("start")
    review_count = col("reviews")
    entry_event = struct(
        (start - hours * HOUR_MS).alias("start"), review_count.alias("change")
    )
    exit_event = struct(start, (-review_count).alias("change"))
    events = timestamp_counts.select(PRODUCT, inline(array(entry_event, exit_event)))
    # Exits sort before entries at the same start, which makes the window's end exclusive.
    running_totals = with_preceding_aggregates(
        events, [PRODUCT], ["start", "change"], {"inside": col("change")}
    )
    return (
        running_totals.filter(col("change") < 0)
        .groupBy(PRODUCT)
        .agg(
            (-F.sum("change")).alias("dated_count"),
            timestamp_millis(max_by(start, struct("inside", -start))).alias(
                "peak_start"
            ),
            F.max("inside").alias("peak_count"),
        )
        .withColumn("peak_share", col("peak_count") / col("dated_count"))
    )


def detect_monthly_rating_shifts(
    deduped: DataFrame, min_ratings: int = 5, min_shift: float = 1.0
) -> DataFrame:
    """Compare each product's monthly mean rating with its mean over all prior months; flag shifts."""
    monthly_totals = (
        deduped.dropna(subset=[PRODUCT, "date_reviewed", "user_rating"])
        .groupBy(PRODUCT, utc_month("date_reviewed").alias("review_month"))
        .agg(F.count("*").alias("rating_count"), F.sum("user_rating").alias("stars"))
    )
    month_window = Window.partitionBy(PRODUCT).orderBy("review_month")
    prior_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_count = F.sum("rating_count").over(prior_window)
    comparison = monthly_totals.select(
        PRODUCT,
        "review_month",
        "rating_count",
        (col("stars") / col("rating_count")).alias("avg_rating"),
        zeroifnull(prior_count).alias("prior_count"),
        (F.sum("stars").over(prior_window) / prior_count).alias("prior_avg_rating"),
    )
    has_min_ratings = least("rating_count", "prior_count") >= max(min_ratings, 1)
    rating_shift = round_for_stability(
        F.abs(col("avg_rating") - col("prior_avg_rating"))
    )
    return comparison.withColumn(
        "is_shift", has_min_ratings & (rating_shift >= min_shift)
    )


def build_review_drilldown(deduped: DataFrame, scored: DataFrame) -> DataFrame:
    """Number each scored product's reviews chronologically and add the prior mean rating."""
    reviews = deduped.select(
        REVIEW_SEQ, PRODUCT, "date_reviewed", "user_rating"
    ).dropna(subset=PRODUCT)
    rating = col("user_rating")
    micros = unix_micros("date_reviewed")
    history = with_preceding_aggregates(
        reviews,
        [PRODUCT],
        [asc_nulls_last("date_reviewed"), REVIEW_SEQ],
        sums={
            "earlier": lit(1),
            "rated": rating.isNotNull().cast("int"),
            "stars": rating,
        },
        maxima={"previous": micros},
    )
    timeline = history.select(
        REVIEW_SEQ,
        PRODUCT,
        (col("earlier") + 1).alias("review_no"),
        "date_reviewed",
        "user_rating",
        try_divide("stars", "rated").alias("prior_avg_rating"),
        floor((micros - col("previous")) / 1_000_000).alias("seconds_since_previous"),
    )
    scores = scored.select(PRODUCT, *SCORE_COLUMNS)
    hot_keys = find_hot_keys(reviews, [PRODUCT])
    joined = salted_join(
        timeline, scores, [PRODUCT], spread_by=[REVIEW_SEQ], hot=hot_keys
    )
    return joined.select(*timeline.columns, *SCORE_COLUMNS)
