"""Queries that build the dashboard tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from truestars.columns import BRAND, CATEGORY
from truestars.insights import dashboard
from truestars.operators.features import FEATURE_INPUTS
from truestars.operators.products import score_deduplicated_reviews
from truestars.operators.reviews import deduplicate_reviews
from truestars.plans import inputs
from truestars.sources.tables import write_table
from truestars.sources.workspace import materialize, unique_shared_path


def brand_confidence(
    spark: SparkSession,
    folder: str,
    as_of: datetime = inputs.DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Write and return confidence and reliability scores per brand."""
    brands = dashboard.aggregate_brand_confidence(
        inputs.scored(spark, folder, as_of, BRAND)
    )
    return write_table(
        brands, f"{output or unique_shared_path(spark, 'dashboard')}/brands"
    )


def brand_score_breakdown(
    spark: SparkSession, folder: str, as_of: datetime = inputs.DEFAULT_AS_OF
) -> DataFrame:
    """Break down each brand's confidence score into its reward and penalty terms."""
    return dashboard.aggregate_brand_confidence_terms(
        inputs.scored(spark, folder, as_of, BRAND)
    )


def example_reviews_with_badges(
    spark: SparkSession, folder: str, as_of: datetime = inputs.DEFAULT_AS_OF
) -> DataFrame:
    """Return each brand's three most helpful reviews with their product's confidence badge."""
    brands = inputs.load_catalog(spark, folder, BRAND)
    return dashboard.select_example_reviews(
        inputs.reviews(spark, folder), brands, as_of
    )


def score_histogram(
    spark: SparkSession, folder: str, as_of: datetime = inputs.DEFAULT_AS_OF
) -> DataFrame:
    """Build histograms of the confidence and reliability scores per category."""
    return dashboard.score_histogram(inputs.scored(spark, folder, as_of, CATEGORY))


def category_brand_rollup(
    spark: SparkSession, folder: str, as_of: datetime = inputs.DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate reliability metrics overall, by category, by brand, and by category and brand."""
    deduped = materialize(
        deduplicate_reviews(inputs.reviews(spark, folder), FEATURE_INPUTS)
    )
    scored = score_deduplicated_reviews(
        deduped, inputs.load_catalog(spark, folder, CATEGORY, BRAND), as_of
    )
    return dashboard.build_category_brand_rollup(scored, deduped)


def most_reliable_products(
    spark: SparkSession, folder: str, as_of: datetime = inputs.DEFAULT_AS_OF
) -> DataFrame:
    """Return each category's ten most reliable products, with their rank by raw mean rating."""
    return dashboard.get_most_reliable_products(
        inputs.scored(spark, folder, as_of, CATEGORY, "product_title")
    )
