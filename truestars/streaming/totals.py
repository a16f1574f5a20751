"""Running totals per brand and per product and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, try_divide, unix_micros

from truestars.columns import BRAND, PRODUCT
from truestars.functions.times import HOUR_MS, utc_day
from truestars.operators.brands import UNKNOWN_BRAND
from truestars.operators.reviews import cast_reviews
from truestars.sources.upserts import BucketedTable
from truestars.sources.workspace import stage
from truestars.streaming.job import StreamJob, upsert_job


def daily_review_counts(
    reviews: DataFrame, folder: str, late_after_hours: int = 168
) -> StreamJob:
    """Build a job that upserts review count, late count and mean rating per product and UTC day."""
    arrival_delay_us = unix_micros("received_at") - unix_micros("date_reviewed")
    daily_totals = (
        cast_reviews(reviews)
        .dropna(subset=[PRODUCT, "date_reviewed"])
        .groupBy(PRODUCT, utc_day("date_reviewed").alias("review_day"))
        .agg(
            count("*").alias("review_count"),
            count_if(arrival_delay_us > late_after_hours * HOUR_MS * 1000).alias(
                "late_count"
            ),
            avg("user_rating").alias("avg_rating"),
        )
    )
    return upsert_job(daily_totals, [PRODUCT, "review_day"], ["review_day"], folder)


def brand_totals(reviews: DataFrame, brands: DataFrame, folder: str) -> StreamJob:
    """Build a job tracking review count, verified ratio, mean rating and latest arrival per brand.

    `brands` is a static lookup table with one row per product. The streaming state holds one
    aggregate row per product, so popular products do not skew the join, and restarting with an
    updated lookup table regroups all products under their current brands.
    """
    brands = stage(brands.select(PRODUCT, BRAND))
    reviews_by_product = cast_reviews(reviews).groupBy(PRODUCT)
    product_totals = reviews_by_product.agg(
        count("*").alias("reviews"),
        count_if("verified_purchases").alias("verified"),
        count("user_rating").alias("rated"),
        F.sum("user_rating").alias("stars"),
        F.max("received_at").alias("received_at"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with_brands = (
            stage(batch_df).join(brands, PRODUCT, "left").fillna({BRAND: UNKNOWN_BRAND})
        )
        totals = with_brands.groupBy(BRAND).agg(
            F.sum("reviews").alias("review_count"),
            (F.sum("verified") / F.sum("reviews")).alias("verified_ratio"),
            try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
            F.max("received_at").alias("last_received_at"),
        )
        table = BucketedTable(f"{folder}/table", totals, [BRAND])
        table.synchronize(str(batch_id), totals, [BRAND])

    return StreamJob(product_totals, folder, write_batch, output_mode="complete")
