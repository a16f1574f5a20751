"""Detect sessions in which one user reviews several products in quick succession.

Spark's session windows need a watermark and process all of a user's rows in one task. This job
instead aggregates reviews by user, product and time slot, then rebuilds the sessions of each
batch's users from those aggregates. A row can arrive arbitrarily late and still merge two sessions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lag,
    unix_millis,
)

from truestars.columns import PRODUCT, USER
from truestars.operators.reviews import cast_reviews
from truestars.operators.skew import salted_join
from truestars.sources.upserts import BucketedTable
from truestars.sources.workspace import stage
from truestars.streaming.job import StreamJob

_ACTIVITY_KEY = [USER, "slot", PRODUCT]


def reviewer_sprees(
    reviews: DataFrame, folder: str, max_gap_minutes: int = 30, min_products: int = 3
) -> StreamJob:
    """Maintain one row in `<folder>/table` per session with at least `min_products` products."""
    max_gap_ms = max_gap_minutes * 60_000
    slot_activity = (
        cast_reviews(reviews)
        .dropna(subset=[USER, PRODUCT, "date_reviewed"])
        .withColumn("slot", floor(unix_millis("date_reviewed") / max_gap_ms))
        .groupBy(_ACTIVITY_KEY)
        .agg(
            F.min("date_reviewed").alias("first_time"),
            F.max("date_reviewed").alias("last_time"),
            count("*").alias("review_count"),
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        activity_table = BucketedTable(f"{folder}/activity", batch, [USER])
        users = (
            activity_table.upsert(str(batch_id), batch, _ACTIVITY_KEY)
            .select(USER)
            .distinct()
        )
        sessions = _sessionize(stage(activity_table.matching(users)), max_gap_ms)
        sprees = sessions.filter(col("product_count") >= min_products)
        sprees_table = BucketedTable(f"{folder}/table", sprees, [USER])
        sprees_table.update(str(batch_id), users, lambda _: sprees)

    return StreamJob(slot_activity, folder, write_batch, output_mode="update")


def _activity_aggregates() -> list[Column]:
    return [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("review_count").alias("review_count"),
    ]


def _sessionize(activity: DataFrame, max_gap_ms: int) -> DataFrame:
    """Group each user's activity into sessions separated by gaps longer than `max_gap_ms`.

    Slots are as long as the maximum gap, so session boundaries can only fall between slots. The
    window therefore needs one row per slot, which the time range bounds even for a bot account.
    """
    user_window = Window.partitionBy(USER).orderBy("slot")
    gap_ms = unix_millis("first_time") - unix_millis(lag("last_time").over(user_window))
    slot_sessions = (
        activity.groupBy(USER, "slot")
        .agg(*_activity_aggregates())
        .withColumn("after_pause", gap_ms > max_gap_ms)
        .select(
            USER, "slot", count_if("after_pause").over(user_window).alias("sitting")
        )
    )
    return (
        salted_join(activity, slot_sessions, [USER, "slot"], spread_by=[PRODUCT])
        .groupBy(USER, "sitting")
        .agg(*_activity_aggregates(), count_distinct(PRODUCT).alias("product_count"))
        .drop("sitting")
    )
