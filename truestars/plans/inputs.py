"""Shared inputs and defaults for the named queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from truestars.columns import (
    META_RENAMES,
    PRODUCT,
    REVIEW_RENAMES,
    restore_raw_column_names,
)
from truestars.graph.links import ReviewGraph
from truestars.operators.features import aggregate_by_product, vote_aggregates
from truestars.operators.listings import clean_meta, listed_product_keys
from truestars.operators.products import score_products
from truestars.operators.reviews import deduplicate_reviews
from truestars.sources.tables import read_table

DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=UTC)


def reviews(spark: SparkSession, folder: str, spread: bool = False) -> DataFrame:
    """Read the reviews, raw or as loaded from dumps; see `read_table` for `spread`."""
    return read_table(spark, folder, "reviews", spread)


def meta(spark: SparkSession, folder: str, spread: bool = False) -> DataFrame:
    """Read the product listings, raw or as loaded from dumps; see `read_table` for `spread`."""
    return read_table(spark, folder, "product_meta", spread)


def read_raw_reviews(
    spark: SparkSession, folder: str, spread: bool = False
) -> DataFrame:
    """Read the reviews with their raw column names."""
    return restore_raw_column_names(reviews(spark, folder, spread), REVIEW_RENAMES)


def read_raw_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Read the product listings with their raw column names."""
    return restore_raw_column_names(meta(spark, folder), META_RENAMES)


def kept(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Return the product key and `columns` of the deduplicated reviews."""
    return deduplicate_reviews(reviews(spark, folder), [PRODUCT, *columns])


def load_catalog(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Return one row per listed product, with `columns` from its cleaned listing."""
    listings = meta(spark, folder)
    return clean_meta(listings, columns) if columns else listed_product_keys(listings)


def scored(
    spark: SparkSession, folder: str, as_of: datetime, *columns: str
) -> DataFrame:
    """Return the scored products, with `columns` from their cleaned listings."""
    return score_products(
        reviews(spark, folder), load_catalog(spark, folder, *columns), as_of
    )


def product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute review count, uncapped votes and mean rating for products eligible for scoring."""
    deduped = kept(spark, folder, "user_rating", "helpful_votes")
    totals = aggregate_by_product(
        deduped, avg_rating=avg("user_rating"), **vote_aggregates()
    )
    return totals.join(load_catalog(spark, folder), PRODUCT)


def graph(spark: SparkSession, folder: str) -> ReviewGraph:
    """Build the bipartite user-product review graph."""
    return ReviewGraph.of_reviews(reviews(spark, folder))
