"""Reviewer credibility metrics, per reviewer and per product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    least,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from truestars.columns import PRODUCT, USER
from truestars.functions.numbers import round_for_stability, fraction_where, sum_or_zero
from truestars.functions.times import utc_day
from truestars.graph.links import ReviewGraph
from truestars.operators.features import FEATURE_INPUTS, aggregate_by_product
from truestars.operators.reviews import deduplicate_reviews
from truestars.operators.skew import salted_join, find_hot_keys
from truestars.sources.workspace import materialize


def build_reviewer_profiles(reviews: DataFrame) -> DataFrame:
    """Profile reviewers by activity, verified ratio, daily peak and deviation from peer ratings."""
    deduped = materialize(deduplicate_reviews(reviews, FEATURE_INPUTS))
    user_reviews = deduped.dropna(subset=USER)
    product_totals = aggregate_by_product(
        deduped, all_stars=F.sum("user_rating"), all_rated=count("user_rating")
    )

    # Pre-aggregate by rating so window partitions stay small however often a user rates a product.
    rating_stats = user_reviews.groupBy(USER, PRODUCT, "user_rating").agg(
        count("*").alias("reviews"),
        count("user_rating").alias("rated"),
        F.sum("user_rating").alias("stars"),
        count_if("verified_purchases").alias("verified"),
        F.sum("helpful_votes").alias("votes"),
    )
    user_product_window = Window.partitionBy(USER, PRODUCT)
    is_first = row_number().over(user_product_window.orderBy("user_rating")) == 1
    rating_stats = rating_stats.withColumns(
        {
            "own_stars": F.sum("stars").over(user_product_window),
            "own_rated": F.sum("rated").over(user_product_window),
            "new_product": is_first & col(PRODUCT).isNotNull(),
        }
    )
    hot_keys = find_hot_keys(user_reviews, [PRODUCT])
    joined = salted_join(
        rating_stats, product_totals, [PRODUCT], "left", spread_by=[USER], hot=hot_keys
    )
    leave_one_out_mean = try_divide(
        col("all_stars") - col("own_stars"), col("all_rated") - col("own_rated")
    )
    deviation = F.abs(col("user_rating") - leave_one_out_mean)
    weight = when(deviation.isNotNull(), col("rated"))
    profiles = joined.groupBy(USER).agg(
        F.sum("reviews").alias("review_count"),
        count_if("new_product").alias("products_reviewed"),
        (F.sum("verified") / F.sum("reviews")).alias("verified_ratio"),
        sum_or_zero("votes").alias("helpful_votes"),
        try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
        (F.sum(deviation * weight) / F.sum(weight)).alias("avg_deviation"),
    )

    daily_counts = (
        user_reviews.dropna(subset="date_reviewed")
        .groupBy(USER, utc_day("date_reviewed"))
        .count()
    )
    max_daily_counts = daily_counts.groupBy(USER).agg(F.max("count").alias("busiest"))
    return profiles.join(max_daily_counts, USER, "left").select(
        *profiles.drop("avg_deviation").columns,
        zeroifnull("busiest").alias("max_daily_reviews"),
        "avg_deviation",
    )


def summarize_reviewer_experience(graph: ReviewGraph) -> DataFrame:
    """For each product, compute mean products per reviewer and single-product reviewer share."""
    user_degrees = graph.links.groupBy(USER).agg(count("*").alias("breadth"))
    return graph.gather(
        PRODUCT,
        user_degrees,
        reviewer_count=count("*"),
        avg_products_reviewed=avg("breadth"),
        one_product_share=fraction_where(col("breadth") == 1),
    )


def compute_verified_rating_gap(
    deduped: DataFrame, min_reviews: int = 3, min_gap: float = 1.0
) -> DataFrame:
    """Compare verified and unverified ratings of products with both, and flag inflated ones."""
    is_verified = col("verified_purchases").eqNullSafe(True)
    verified_rating = when(is_verified, col("user_rating"))
    unverified_rating = when(~is_verified, col("user_rating"))
    smaller_count = least("verified_count", "unverified_count")
    gap = round_for_stability(col("unverified_avg") - col("verified_avg"))
    rating_stats = aggregate_by_product(
        deduped,
        verified_count=count(verified_rating),
        unverified_count=count(unverified_rating),
        verified_avg=avg(verified_rating),
        unverified_avg=avg(unverified_rating),
    )
    comparable = rating_stats.filter(smaller_count > 0).drop("review_count")
    return comparable.withColumn(
        "is_inflated", (smaller_count >= min_reviews) & (gap >= min_gap)
    )
