"""Tune the watermarked streams by replaying historical data as a batch job.

A stream's settings are fixed once it starts, so evaluate them beforehand. Both backtests use hourly
or daily aggregates to reproduce the exact streaming results for all candidate settings at once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    unix_millis,
    when,
)

from truestars.columns import PRODUCT, REVIEW_SEQ
from truestars.functions.times import DAY_MS, HOUR_MS, utc_day
from truestars.operators.ordered import with_preceding_aggregates
from truestars.operators.reviews import cast_reviews
from truestars.sources.workspace import stage
from truestars.streaming.drift import Cusum, DriftRules

# No delay, 6 hours, 1 day, 3 days, 1 week, 30 days, 90 days and 1 year.
DEFAULT_DELAY_HOURS = (0, 6, 24, 72, 168, 720, 2160, 8760)

_ALARM_COLUMNS = {
    "slack": "double",
    "alarm_limit": "double",
    PRODUCT: "string",
    "day": "long",
    "direction": "string",
    "rating_count": "long",
    "baseline": "double",
    "excess": "double",
}
_OUTPUT_ROWS = 10_000


def closing_delay_tradeoff(
    reviews: DataFrame,
    delays: Sequence[int] = DEFAULT_DELAY_HOURS,
    batch_key: Column | None = None,
) -> DataFrame:
    """Measure the late data `hourly_intake` would exclude for each `close_after_hours` in `delays`.

    Rows with the same `batch_key` form a micro-batch. The key defaults to the UTC arrival day and
    must not be null. Of the `hours` with a valid row, `incomplete_hours` would have been published
    with rows missing, and `missed_hours` would not have been published. The result is empty if
    there are no valid rows.
    """
    batch_key = utc_day("received_at") if batch_key is None else batch_key
    event_hour = floor(unix_millis("date_reviewed") / HOUR_MS)
    valid_df = cast_reviews(reviews).filter(col("date_reviewed") <= col("received_at"))
    counts = stage(
        valid_df.groupBy(batch_key.alias("delivery"), event_hour.alias("hour")).count()
    )
    latest_hours = counts.groupBy("delivery").agg(F.max("hour").alias("latest"))
    watermarks = with_preceding_aggregates(
        latest_hours, [], ["delivery"], {}, {"clock": col("latest")}
    )

    delay, late_count, on_time_count = map(
        col, ("close_after_hours", "late", "counted")
    )
    is_late = coalesce(col("clock") - col("hour") > delay, lit(False))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    hourly_counts = (
        counts.join(watermarks, "delivery")
        .withColumn(
            "close_after_hours", explode(lit(sorted(set(delays))).cast("array<long>"))
        )
        .groupBy(delay, "hour")
        .agg(
            count_rows_where(~is_late).alias("counted"),
            count_rows_where(is_late).alias("late"),
        )
    )
    return hourly_counts.groupBy(delay).agg(
        F.sum(on_time_count).alias("counted_rows"),
        F.sum(late_count).alias("late_rows"),
        (F.sum(late_count) / F.sum(late_count + on_time_count)).alias("late_share"),
        count("*").alias("hours"),
        count_if((late_count > 0) & (on_time_count > 0)).alias("incomplete_hours"),
        count_if(on_time_count == 0).alias("missed_hours"),
    )


def alarm_backtest(
    reviews: DataFrame,
    verdicts: DataFrame,
    slacks: Sequence[float] = (0.25, 0.5, 1.0),
    limits: Sequence[float] = (2.5, 5.0, 10.0),
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Backtest `rating_alarms`, returning one row of metrics per (slack, limit) pair.

    An alarm is judged if a rating for its product and day has a moderator verdict, and confirmed if
    any such rating was abusive. `confirmed_share` is precision: the fraction of judged alarms that
    were confirmed. `caught_share` is recall: the fraction of product-days with abuse that raised
    an alarm.
    """
    param_grid = sorted(
        {(float(slack), float(limit)) for slack in slacks for limit in limits}
    )
    labeled_df = reviews.join(
        verdicts.select(REVIEW_SEQ, "is_abusive"), REVIEW_SEQ, "left"
    )
    daily_df = stage(
        daily_ratings(labeled_df, rules, bool_or("is_abusive").alias("is_abusive"))
    )
    alarms = replay_alarms(
        daily_df,
        [replace(rules, slack=slack, limit=limit) for slack, limit in param_grid],
    )

    param_cols = ["slack", "alarm_limit"]
    confirmed_count = col("confirmed_alarms")
    count_exprs = {
        "alarm_count": count("*"),
        "alarmed_products": count_distinct(PRODUCT),
        "judged_alarms": count("is_abusive"),
        "confirmed_alarms": count_if("is_abusive"),
    }
    counts = alarms.join(daily_df, [PRODUCT, "day"]).groupBy(param_cols)
    counts = counts.agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    pairs = array(*[struct(*map(lit, pair)) for pair in param_grid])
    abuse_total = daily_df.agg(count_if("is_abusive").alias("abusive_days"))
    results = abuse_total.select("*", inline(pairs).alias(*param_cols)).join(
        counts, param_cols, "left"
    )
    return results.fillna(0, list(count_exprs)).select(
        *counts.columns,
        try_divide(confirmed_count, "judged_alarms").alias("confirmed_share"),
        try_divide(confirmed_count, "abusive_days").alias("caught_share"),
    )


def daily_ratings(
    reviews: DataFrame, rules: DriftRules, *extra_aggs: Column
) -> DataFrame:
    """Compute the rating count (`ratings`) and sum (`stars`) per product and arrival `day`.

    Only ratings within the range set by `rules` are included. `day` is the number of UTC days since
    the Unix epoch. `extra_aggs` are computed over the same rows.
    """
    rating = col("user_rating")
    day = floor(unix_millis("received_at") / DAY_MS)
    return (
        cast_reviews(reviews)
        .filter(rating.between(rules.lowest_rating, rules.highest_rating))
        .dropna(subset=[PRODUCT, "received_at"])
        .groupBy(PRODUCT, day.alias("day"))
        .agg(count("*").alias("ratings"), F.sum(rating).alias("stars"), *extra_aggs)
    )


def replay_alarms(daily_df: DataFrame, candidates: Sequence[DriftRules]) -> DataFrame:
    """Return each candidate's alarms, labeled with its `slack` and `alarm_limit`.

    `daily_df` is the output of `daily_ratings`, with one row per product and day regardless of
    review volume. Rows are processed in day order by the same CUSUM detector the stream uses.
    Products with insufficient history are filtered out first.
    """

    def generate_alarms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for product, product_rows in groupby(rows, lambda row: row[0]):
            history = [row[1:] for row in product_rows]
            for rules in candidates:
                cusum = Cusum()
                alarms = [
                    alarm for totals in history for alarm in cusum.add(*totals, rules)
                ]
                for alarm in (*alarms, *cusum.close_day(rules)):
                    yield float(rules.slack), float(rules.limit), product, *alarm

    def generate_alarm_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = generate_alarms(batches)
        while chunk := list(islice(rows, _OUTPUT_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), names=list(_ALARM_COLUMNS))

    min_history = min(rules.min_history for rules in candidates)
    return (
        daily_df.withColumn("total", F.sum("ratings").over(Window.partitionBy(PRODUCT)))
        .filter(col("total") > min_history)
        .sortWithinPartitions(PRODUCT, "day")
        .select(PRODUCT, "day", "ratings", "stars")
        .mapInArrow(
            generate_alarm_batches, ", ".join(map(" ".join, _ALARM_COLUMNS.items()))
        )
    )
