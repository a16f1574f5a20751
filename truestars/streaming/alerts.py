"""Alerts on bursts of unverified reviewers, and on labels that contradict a rating.

Both jobs retain state indefinitely and use no watermark, so late rows are never dropped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    timestamp_millis,
    unix_micros,
    unix_millis,
)

from truestars.columns import DELETED, PRODUCT, REVIEW_SEQ, USER
from truestars.functions.numbers import finite_or_null
from truestars.functions.times import HOUR_MS
from truestars.insights.sentiment import (
    NEGATIVE,
    NEUTRAL_RATING,
    POSITIVE,
    clean_label,
    contradicts,
)
from truestars.operators.reviews import cast_reviews
from truestars.operators.skew import salted_join
from truestars.sources.tables import read_back
from truestars.sources.upserts import BucketedTable
from truestars.sources.workspace import stage
from truestars.streaming.job import StreamJob, append_batch, read_appended

# Time steps per partition of the visits table. A batch reads only partitions its windows overlap.
_STEPS_PER_PERIOD = 512

_MISMATCH_SCHEMA = f"{REVIEW_SEQ} long, label string, labeled_at timestamp, {PRODUCT} string, rating double"


def burst_alerts(
    reviews: DataFrame,
    folder: str,
    step_hours: int = 6,
    steps_per_window: int = 4,
    min_unverified: int = 5,
) -> StreamJob:
    """Flag product windows with at least `min_unverified`, and a majority of, unverified reviewers.

    Each review's product, user and time step are appended once to `<folder>/visits`, and the
    sliding windows affected by a batch are recomputed from that table. Spark's state store would
    need a row per user per window, even though very few windows approach the alert threshold.
    Alerts that no longer apply are deleted from `<folder>/table`.
    """
    step_ms = step_hours * HOUR_MS
    visits_path = f"{folder}/visits"
    step, offset = col("step"), steps_per_window - 1
    visits = (
        cast_reviews(reviews)
        .dropna(subset=[PRODUCT, USER, "date_reviewed"])
        .withColumn("step", floor(unix_millis("date_reviewed") / step_ms))
        .withColumn("is_unverified", ~col("verified_purchases").eqNullSafe(True))
        .select(PRODUCT, USER, step, "is_unverified", _period(step))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        nearby = batch.select(
            explode(sequence(_period(step - offset), _period(step + offset)))
        )
        periods = nearby.agg(collect_set("col")).first()[0]
        history = batch.withColumn("batch_id", lit(batch_id).cast("long"))
        if periods:
            append_batch(
                batch.hint("rebalance", "period"), visits_path, batch_id, ["period"]
            )
            history = read_back(history, visits_path).filter(
                col("period").isin(periods)
            )
        windows = _find_burst_windows(history, steps_per_window, min_unverified)
        window_start = timestamp_millis(col("first_step") * step_ms).alias(
            "window_start"
        )
        updated = windows.filter(col("batch_id") == batch_id)
        updated = updated.select(
            PRODUCT, window_start, "user_count", "unverified_users"
        )
        # The unverified count never decreases, so windows below the minimum have no alert to delete.
        changes = updated.withColumn(
            DELETED, col("unverified_users") * 2 <= col("user_count")
        )
        table = BucketedTable(f"{folder}/table", updated, ["window_start"])
        table.upsert(str(batch_id), changes, [PRODUCT, "window_start"])

    return StreamJob(visits, folder, write_batch)


def label_mismatches(
    reviews: DataFrame, labels: DataFrame, folder: str, within_hours: int = 168
) -> StreamJob:
    """Append labels that contradict a review's rating, if given `within_hours` after its arrival.

    Either side of the join may arrive first, with any delay, and labels are deduplicated. Rows that
    can never produce a mismatch are filtered out first to keep them out of the join state.
    """
    seq = col(REVIEW_SEQ).cast("long")
    ratings = reviews.select(seq, "received_at", PRODUCT, col("rating").cast("double"))
    cleaned_labels = labels.select(
        seq, clean_label("label").alias("label"), "labeled_at"
    )
    polar_labels = cleaned_labels.filter(
        col("label").isin(POSITIVE, NEGATIVE)
    ).dropDuplicates()
    delay_micros = unix_micros("labeled_at") - unix_micros("received_at")
    mismatches = (
        polar_labels.join(
            ratings.filter(finite_or_null("rating") != NEUTRAL_RATING), REVIEW_SEQ
        )
        .filter(contradicts(col("label"), col("rating")))
        .filter(delay_micros.between(0, within_hours * HOUR_MS * 1000))
        .drop("received_at")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, f"{folder}/table", batch_id)

    return StreamJob(mismatches, folder, write_batch, read_label_mismatches)


def read_label_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Read all mismatches that a `label_mismatches` job has written to `folder`."""
    return read_appended(spark, f"{folder}/table", _MISMATCH_SCHEMA)


def _period(step: Column) -> Column:
    return floor(step / _STEPS_PER_PERIOD).alias("period")


def _find_burst_windows(
    visits: DataFrame, steps_per_window: int, min_unverified: int
) -> DataFrame:
    """Return exact user counts and the latest `batch_id` for windows with enough unverified users.

    The visit count is an upper bound on users, so only windows with enough visits need a distinct
    count.
    """
    step = col("step")
    start = col("first_step")
    offset = steps_per_window - 1
    unverified = visits.filter("is_unverified") if min_unverified > 0 else visits
    candidates = stage(
        unverified.select(
            PRODUCT, explode(sequence(step - offset, step)).alias("first_step")
        )
        .groupBy(PRODUCT, start)
        .count()
        .filter(col("count") >= min_unverified)
        .select(PRODUCT, start, explode(sequence(start, start + offset)).alias("step"))
    )
    return (
        salted_join(visits, candidates, [PRODUCT, "step"], spread_by=[USER])
        .groupBy(PRODUCT, start, USER)
        .agg(
            bool_or("is_unverified").alias("is_unverified"),
            F.max("batch_id").alias("batch_id"),
        )
        .groupBy(PRODUCT, start)
        .agg(
            count("*").alias("user_count"),
            count_if("is_unverified").alias("unverified_users"),
            F.max("batch_id").alias("batch_id"),
        )
        .filter(col("unverified_users") >= min_unverified)
    )
