"""Approximate aggregations using bounded-size sketches that can be merged in any order."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    call_function,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    lower,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from truestars.columns import BRAND, PRODUCT, REVIEW_SEQ, USER
from truestars.functions.numbers import sum_or_zero
from truestars.functions.text import strip
from truestars.functions.times import utc_month
from truestars.operators.reviews import cast_reviews
from truestars.operators.skew import salted_join
from truestars.sources.workspace import materialize

# A theta sketch keeps the 2^13 smallest hashes: at most 64 KB, exact up to 8,192 users, and
# about 1.1% standard error beyond. Unlike HyperLogLog's, its estimate is independent of row order.
_LOG_SKETCH_SIZE = 13

# Tracking (this factor / min_share) texts keeps the count error under min_share / 4 of the rows.
_TRACKED_PER_REPORTED = 24


def _user_sketch() -> Column:
    # Hash the IDs first because the sketch would otherwise skip null and empty values.
    return theta_sketch_agg(xxhash64(USER), _LOG_SKETCH_SIZE)


def _estimate_distinct_users(sketch: Column, row_count: Column) -> Column:
    return least(theta_sketch_estimate(sketch), row_count).alias("approx_users")


def unique_reviewers(reviews: DataFrame) -> DataFrame:
    """Count rows and estimate distinct users per product, treating all null IDs as one user."""
    row_count = count("*")
    by_product = reviews.dropna(subset=PRODUCT).groupBy(PRODUCT)
    return by_product.agg(
        row_count.alias("row_count"),
        _estimate_distinct_users(_user_sketch(), row_count),
    )


def build_monthly_brand_summaries(reviews: DataFrame, brands: DataFrame) -> DataFrame:
    """Build a row count and user sketch per brand and month from reviews with a user and date."""
    valid_reviews = (
        cast_reviews(reviews)
        .select(REVIEW_SEQ, PRODUCT, USER, "date_reviewed")
        .dropna()
    )
    return (
        salted_join(valid_reviews, brands, [PRODUCT], spread_by=[REVIEW_SEQ])
        .groupBy(BRAND, utc_month("date_reviewed").alias("review_month"))
        .agg(count("*").alias("row_count"), _user_sketch().alias("user_sketch"))
    )


def rolling_brand_reviewers(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Count rows and estimate distinct users over the `months` ending with each monthly summary."""
    row_count = F.sum("row_count")
    return (
        summaries.withColumn("age", explode(sequence(lit(0), lit(months - 1))))
        .groupBy(BRAND, add_months("review_month", col("age")).alias("review_month"))
        .agg(
            F.min("age").alias("age"),
            row_count.alias("row_count"),
            _estimate_distinct_users(
                theta_union_agg("user_sketch", _LOG_SKETCH_SIZE), row_count
            ),
        )
        .filter(col("age") == 0)
        .drop("age")
    )


def percentile_table(
    products: DataFrame,
    metrics: Sequence[str],
    percentiles: Sequence[int] = (25, 50, 75, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return one row per metric and percentile, with relative rank error of about 1/`accuracy`."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = {
        metric: percentile_approx(metric, fractions, accuracy) for metric in metrics
    }
    rows = [
        struct(
            lit(metric).alias("metric"),
            lit(percentile).cast("long").alias("percent_point"),
            count(metric).alias("product_count"),
            estimates[metric][i].cast("double").alias("approx_value"),
        )
        for metric in metrics
        for i, percentile in enumerate(percentiles)
    ]
    return products.agg(array(*rows).alias("rows")).select(inline("rows"))


def frequent_texts(reviews: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find frequent review texts after stripping and lowercasing them.

    Returns every text with at least `min_share` of the non-empty rows, and none below half that.
    Each input partition is reduced to a frequent-items sketch in one pass. A sketch's error is
    proportional to its row count, so the same relative bound holds for the whole table.
    """
    max_tracked = lit(math.ceil(_TRACKED_PER_REPORTED / min_share))
    texts = cast_reviews(reviews).select(strip("review_text").alias("text"))
    summaries = materialize(
        texts.filter(col("text") != "")
        .select(spark_partition_id().alias("part"), lower("text").alias("text"))
        .groupBy("part")
        .agg(
            count("*").alias("rows"),
            call_function("approx_top_k", col("text"), max_tracked, max_tracked).alias(
                "frequent"
            ),
        )
    )
    total_count = summaries.agg(sum_or_zero("rows")).first()[0]
    return (
        summaries.select(inline("frequent"))
        .groupBy(col("item").alias("review_text"))
        .agg(F.sum("count").alias("approx_count"))
        .filter(col("approx_count") >= 0.75 * min_share * total_count)
        .withColumn("total_count", lit(total_count).cast("long"))
    )
