"""Approximate queries that trade a small, bounded error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from truestars.columns import BRAND
from truestars.graph.overlap import find_similar_products
from truestars.insights import sketches
from truestars.plans import inputs
from truestars.sources.tables import write_table
from truestars.sources.workspace import unique_shared_path


def approx_unique_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct reviewers per product."""
    return sketches.unique_reviewers(inputs.reviews(spark, folder))


def approx_outlier_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quartiles and 99th percentiles of the metrics used for caps and outlier bounds."""
    metrics = ["review_count", "raw_votes", "avg_rating"]
    return sketches.percentile_table(inputs.product_totals(spark, folder), metrics)


def approx_reviewer_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find products with high reviewer overlap, using compact signatures of their reviewer sets."""
    return find_similar_products(inputs.graph(spark, folder))


def approx_frequent_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the frequent texts (heavy hitters) that make up a notable share of all reviews."""
    return sketches.frequent_texts(inputs.reviews(spark, folder))


def approx_brand_reviewers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate each brand's distinct reviewers over a rolling year from stored monthly sketches."""
    brands = inputs.load_catalog(spark, folder, BRAND)
    summaries = sketches.build_monthly_brand_summaries(
        inputs.reviews(spark, folder), brands
    )
    path = f"{output or unique_shared_path(spark, 'brand-reviewers')}/monthly_summaries"
    return sketches.rolling_brand_reviewers(write_table(summaries, path))
