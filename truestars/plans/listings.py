"""Queries about listing changes, free-form attributes and value for money."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from truestars.columns import BRAND, CATEGORY, META_RENAMES, PRODUCT, REVIEW_SEQ, USER
from truestars.insights import dashboard, listing_changes, prices, timeline
from truestars.jobs.intake import write_attributes
from truestars.jobs.listing_feed import get_latest_listings
from truestars.jobs.reconciliation import diff_loads
from truestars.operators.reviews import cast_reviews
from truestars.plans import inputs
from truestars.sources.dumps import (
    META_DUMP,
    REVIEW_DUMP,
    select_valid_rows,
    parse_lines,
)
from truestars.sources.tables import read_table, write_table
from truestars.sources.workspace import unique_shared_path


def reviews_with_listing_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each review to its product's brand and price as of the review date."""
    reviews = cast_reviews(inputs.reviews(spark, folder))
    review_dates = reviews.select(REVIEW_SEQ, PRODUCT, "date_reviewed")
    return prices.with_listing_as_of(
        review_dates, _load_listing_versions(spark, folder, BRAND, "product_price")
    )


def inherited_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Find products that received some of their reviews while listed under another brand."""
    deduped = inputs.kept(spark, folder, "date_reviewed", "user_rating")
    return listing_changes.find_products_with_inherited_reviews(
        deduped, _load_listing_versions(spark, folder, BRAND)
    )


def price_change_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Compare ratings in the 30 days before and after each price change."""
    deduped = inputs.kept(spark, folder, "date_reviewed", "user_rating")
    return listing_changes.compute_price_change_effects(
        deduped, _load_listing_versions(spark, folder, "product_price")
    )


def brand_sale_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each brand's price cuts into sale periods and summarize its ratings during each."""
    deduped = inputs.kept(spark, folder, "date_reviewed", "user_rating")
    versions = _load_listing_versions(spark, folder, "product_price")
    return listing_changes.compute_brand_sale_effects(
        deduped, versions, inputs.load_catalog(spark, folder, BRAND)
    )


def bursts_during_price_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Join review burst periods to the price cut periods that may explain them."""
    deduped = inputs.kept(spark, folder, USER, "date_reviewed", "verified_purchases")
    return prices.join_bursts_to_price_cuts(
        prices.merge_consecutive_bursts(timeline.daily_bursts(deduped)),
        prices.find_price_cuts(_load_listing_versions(spark, folder, "product_price")),
        inputs.load_catalog(spark, folder, BRAND),
    )


def diff_catalog_loads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Find products that differ between the crawled listings and the catalog after all updates."""
    output = output or unique_shared_path(spark, "catalog-diff")
    current = get_latest_listings(
        inputs.meta(spark, folder), read_table(spark, folder, "meta_updates")
    )
    write_table(current, f"{output}/current")
    compare_cols = [CATEGORY, "description", *META_RENAMES]
    crawled_path = f"{folder}/product_meta.parquet"
    return diff_loads(
        spark, crawled_path, f"{output}/current", [PRODUCT], compare_cols, output
    )


def dump_attributes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Flatten the raw dumps' free-form fields into path-value rows, then write and return them."""
    reviews, listings = (
        select_valid_rows(
            parse_lines(
                read_table(spark, folder, name, spread=True), schema.with_every_field()
            )
        ).select(lit(name).alias("source_table"), "line_seq", PRODUCT, "extra_json")
        for name, schema in (("review_lines", REVIEW_DUMP), ("meta_lines", META_DUMP))
    )
    key_cols = ["source_table", "line_seq"]
    return write_attributes(
        reviews.union(listings), key_cols, output or unique_shared_path(spark, "dumps")
    )


def best_value_products(
    spark: SparkSession, folder: str, as_of: datetime = inputs.DEFAULT_AS_OF
) -> DataFrame:
    """Find each category's Pareto-optimal products by price, rating and reliability."""
    listing_cols = (CATEGORY, "product_title", "product_price")
    return dashboard.find_best_value_products(
        inputs.scored(spark, folder, as_of, *listing_cols)
    )


def cheaper_alternatives(
    spark: SparkSession, folder: str, as_of: datetime = inputs.DEFAULT_AS_OF
) -> DataFrame:
    """Match each product to the cheapest in its category with no worse rating and reliability."""
    listing_cols = (CATEGORY, "product_title", "product_price")
    return dashboard.find_cheaper_alternatives(
        inputs.scored(spark, folder, as_of, *listing_cols)
    )


def _load_listing_versions(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    updates = read_table(spark, folder, "meta_updates")
    return prices.build_listing_versions(inputs.meta(spark, folder), updates, columns)
