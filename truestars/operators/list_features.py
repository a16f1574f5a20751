"""Features for products whose reviews are stored as parallel arrays in a single row.

All computation is row-local, so nested reviews are never shuffled. The result of each array
traversal is stored in a temporary column so that Spark does not recompute it for every use.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_size,
    col,
    sort_array,
    sqrt,
    try_divide,
    zeroifnull,
)

from truestars.columns import USER, require_columns
from truestars.functions import lists
from truestars.operators.columnwise import map_columns
from truestars.operators.features import (
    is_recent,
    rating_distribution_features,
    review_velocity_features,
    reviewer_diversity_features,
)
from truestars.rules import DEFAULT_RULES, ScoringRules


def add_list_features(
    products: DataFrame, as_of: datetime, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Add each feature group whose input column exists. Arrays may be null, empty or ragged.

    `review_count` is the length of `review_text`, and must be supplied if that column is absent.
    Verified flags and votes are replaced by their totals.
    """
    if "review_text" in products.columns:
        products = products.withColumn("review_count", lists.length("review_text"))
    require_columns(products, ["review_count"], "a product table without review_text")

    products = map_columns(products, ["helpful_votes"], lists.collapse_to_sum)
    if "verified_purchases" in products.columns:
        products = map_columns(products, ["verified_purchases"], lists.collapse_to_int)
        ratio = try_divide("verified_purchases", "review_count")
        products = products.withColumn("verified_ratio", ratio)
    if "user_rating" in products.columns:
        products = _with_rating_features(products)
    if "date_reviewed" in products.columns:
        products = _with_time_features(products, as_of, rules)
    if USER in products.columns:
        products = _with_reviewer_features(products)
    return products


def _with_rating_features(products: DataFrame) -> DataFrame:
    ratings = lists.to_number_list(
        col("user_rating"), products.schema["user_rating"].dataType
    )
    non_null_ratings = col("_rated")
    moments = col("_moments")
    distribution_features = rating_distribution_features(
        n=array_size("_ratings"),
        rated=array_size(non_null_ratings),
        constant=array_min(non_null_ratings) == array_max(non_null_ratings),
        deviation=sqrt(moments["m2"]),
        g1=try_divide(moments["m3"], moments["m2"] ** 1.5),
        g2=try_divide(moments["m4"], moments["m2"] ** 2) - 3,
    )
    return (
        products.withColumn("_ratings", ratings)
        .withColumn("_rated", array_compact("_ratings"))
        .withColumn("_moments", lists.central_moments(non_null_ratings))
        .withColumns({"avg_rating": moments["mean"], **distribution_features})
        .drop("_ratings", "_rated", "_moments")
    )


def _with_time_features(
    products: DataFrame, as_of: datetime, rules: ScoringRules
) -> DataFrame:
    date_type = products.schema["date_reviewed"].dataType
    timestamps = lists.to_timestamp_list(col("date_reviewed"), date_type)
    recent_count = array_size(
        F.filter("_times", lambda ts: is_recent(ts, as_of, rules))
    )
    recent_ratio = zeroifnull(try_divide(recent_count, array_size("_times")))
    velocity_features = review_velocity_features(
        array_min("_times"), recent_ratio, col("review_count"), as_of, rules
    )
    return (
        products.withColumn("_times", timestamps)
        .withColumns(velocity_features)
        .drop("_times")
    )


def _with_reviewer_features(products: DataFrame) -> DataFrame:
    return (
        products.withColumn("_sorted", sort_array(lists.or_empty(USER)))
        .withColumn("_users", lists.length(array_distinct("_sorted")))
        .withColumn("_repeaters", lists.repeated_count("_sorted"))
        .withColumns(reviewer_diversity_features(col("_users"), col("_repeaters")))
        .drop("_sorted", "_users", "_repeaters")
    )
