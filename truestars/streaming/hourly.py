"""Hourly review counts that are published once, when their window closes, and never updated.

A watermark trails the maximum event time. Spark emits each window the watermark passes and evicts
its state, so state size is bounded by the watermark delay. Spark would also drop late rows for a
closed window. To preserve them, the raw rows are unioned with the aggregate and classified against
the same watermark. The job writes four tables under its folder:

* `hours`: each closed hour's `review_count`, `rating_count` and `avg_rating`;
* `late`: rows that arrived after their `hour_start` window closed, with their parsed `stars`;
* `quarantine`: rows with a missing timestamp, or an event time later than their arrival time;
* `ledger`: per-batch `counted`, `late` and `unusable` row counts, which sum to the input count.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
    window,
    zeroifnull,
)

from truestars.functions.times import HOUR_MS
from truestars.operators.reviews import cast_reviews
from truestars.sources import files
from truestars.sources.tables import cached
from truestars.streaming.job import (
    StreamJob,
    append_batch,
    end_of_input_stream,
    read_appended,
)

_OUTCOMES = _COUNTED, _LATE, _UNUSABLE = "counted", "late", "unusable"
_BATCH_STATS_SCHEMA = "counted long, late long, unusable long, latest_millis long"

# By default, Spark's late-event watermark lags its eviction watermark by one batch, so a row's
# outcome would depend on whether a no-data batch ran before it. Use one watermark for both.
_SINGLE_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}


def hourly_intake(
    reviews: DataFrame, folder: str, close_after_hours: int = 168
) -> StreamJob:
    """Count reviews per UTC hour of event time, including duplicates.

    Each batch closes the windows that end at least `close_after_hours` before the maximum valid
    event time, and `finish` closes the rest. Invalid timestamps never advance the watermark, so
    clock skew cannot close windows early. Do not change the delay for an existing folder.
    """
    spark = reviews.sparkSession
    time = col("date_reviewed")
    for table in ("hours", "late", "ledger"):
        files.make_folder(spark, f"{folder}/{table}")
    events = (
        cast_reviews(reviews.withColumn("_raw", struct(*reviews.columns)))
        .select(
            when(time <= col("received_at"), time).alias("time"), "user_rating", "_raw"
        )
        .unionByName(
            end_of_input_stream(spark, folder, "time"), allowMissingColumns=True
        )
    )
    hourly_stats = (
        events.select("time", "user_rating")
        .dropna(subset="time")
        .withWatermark("time", f"{close_after_hours} hours")
        .groupBy(window("time", "1 hour"))
        .agg(
            count("*").alias("review_count"),
            count("user_rating").alias("rating_count"),
            avg("user_rating").alias("avg_rating"),
        )
        .select(col("window.start").alias("hour_start"), "*")
        .drop("window")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        max_time_ms = _max_event_time_before_batch(batch.sparkSession, folder, batch_id)
        hour_start_ms = floor(unix_millis("time") / HOUR_MS) * HOUR_MS
        outcome = (
            when(isnull("_raw"), None)
            .when(isnull("time"), _UNUSABLE)
            .when(
                hour_start_ms + HOUR_MS <= max_time_ms - close_after_hours * HOUR_MS,
                _LATE,
            )
            .otherwise(_COUNTED)
        )
        outcome_cols = {
            "outcome": outcome,
            "_raw": when(outcome != _COUNTED, col("_raw")),
        }
        with cached(batch.withColumns(outcome_cols)) as classified:
            totals = classified.agg(
                *[count_if(_has_outcome(name)).alias(name) for name in _OUTCOMES],
                greatest(unix_millis(F.max("time")), lit(max_time_ms)).alias(
                    "latest_millis"
                ),
                count("hour_start").alias("hours"),
            )
            batch_stats = totals.first().asDict()
            if batch_stats.pop("hours"):
                closed_hours = classified.dropna(subset="hour_start").select(
                    hourly_stats.columns
                )
                append_batch(
                    closed_hours.hint("rebalance"), f"{folder}/hours", batch_id
                )
            if batch_stats[_LATE]:
                hour_start = timestamp_millis(hour_start_ms).alias("hour_start")
                late = classified.filter(_has_outcome(_LATE)).select(
                    "_raw.*", hour_start, "stars"
                )
                append_batch(late, f"{folder}/late", batch_id)
            if batch_stats[_UNUSABLE]:
                unusable = classified.filter(_has_outcome(_UNUSABLE)).select("_raw.*")
                append_batch(unusable, f"{folder}/quarantine", batch_id)
        metrics = [
            lit(value).cast("long").alias(name) for name, value in batch_stats.items()
        ]
        append_batch(
            spark.range(1, numPartitions=1).select(metrics),
            f"{folder}/ledger",
            batch_id,
        )

    raw_events = events.withColumnRenamed("user_rating", "stars")
    combined = hourly_stats.unionByName(raw_events, allowMissingColumns=True)
    return StreamJob(
        combined,
        folder,
        write_batch,
        read_hourly_intake,
        settings=_SINGLE_WATERMARK_SETTINGS,
    )


def read_hourly_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Read the closed hours of an `hourly_intake` job, with a `late_count` of excluded rows."""
    schema = "hour_start timestamp, review_count long, avg_rating double"
    late = read_appended(spark, f"{folder}/late", "hour_start timestamp")
    late_counts = late.groupBy("hour_start").agg(count("*").alias("late_count"))
    hours = read_appended(spark, f"{folder}/hours", schema).join(
        late_counts, "hour_start", "full"
    )
    return hours.fillna(0, ["review_count", "late_count"])


def read_restated_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Read the closed hours of an `hourly_intake` job, restated to include late rows.

    `review_count` and `avg_rating` match a batch job over all rows received so far, while
    `published_count` and `published_avg_rating` keep the original values. This reads only the
    `hours` and `late` tables, not the source reviews.
    """
    schema = (
        "hour_start timestamp, review_count long, rating_count long, avg_rating double"
    )
    published = read_appended(spark, f"{folder}/hours", schema).withColumns(
        {
            "published_count": col("review_count"),
            "stars": col("avg_rating") * col("rating_count"),
        }
    )
    late = read_appended(
        spark, f"{folder}/late", "hour_start timestamp, stars double"
    ).withColumns(
        {"review_count": lit(1), "rating_count": isnotnull("stars").cast("long")}
    )
    combined = published.unionByName(late, allowMissingColumns=True)
    return combined.groupBy("hour_start").agg(
        F.sum("review_count").alias("review_count"),
        try_divide(F.sum("stars"), F.sum("rating_count")).alias("avg_rating"),
        zeroifnull(F.max("published_count")).alias("published_count"),
        F.max("avg_rating").alias("published_avg_rating"),
    )


def _has_outcome(outcome: str) -> Column:
    return col("outcome") == outcome


def _max_event_time_before_batch(
    spark: SparkSession, folder: str, batch_id: int
) -> int:
    """Return the maximum valid event time of all earlier batches, in epoch milliseconds."""
    if batch_id == 0:
        return 0
    stats = spark.read.schema(_BATCH_STATS_SCHEMA).parquet(
        f"{folder}/ledger/batch_id={batch_id - 1}"
    )
    return stats.first().latest_millis
