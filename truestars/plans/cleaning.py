"""Queries that validate, deduplicate, clean and nest the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit

from truestars.columns import BRAND, CATEGORY, META_SEQ, PRODUCT, REVIEW_SEQ
from truestars.insights import audit
from truestars.jobs import intake
from truestars.jobs.listing_feed import ProductTable
from truestars.operators import brands, listings, nesting, reviews, stages
from truestars.operators.columnwise import fill_missing, strip_texts
from truestars.operators.dedup import keep_first
from truestars.plans import inputs
from truestars.sources.tables import read_table, write_table
from truestars.sources.workspace import materialize, unique_shared_path


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the first review per user and text, rename columns, fill nulls and cast types."""
    return reviews.clean_reviews(inputs.reviews(spark, folder))


def clean_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's first listing, with a shortened title, a brand and a numeric price."""
    return inputs.load_catalog(spark, folder, CATEGORY, *listings.LISTING_COLUMNS)


def clean_products(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the cleaned table: one row per product, with its reviews as arrays."""
    cleaned = stages.clean_products(
        inputs.reviews(spark, folder), inputs.meta(spark, folder)
    )
    return write_table(
        cleaned, f"{output or unique_shared_path(spark, 'products')}/cleaned"
    )


def clean_products_in_pages(
    spark: SparkSession, folder: str, page_size: int = 500
) -> DataFrame:
    """Return the cleaned table, paginating products with many reviews to bound row size."""
    return stages.clean_products(
        inputs.reviews(spark, folder), inputs.meta(spark, folder), page_size
    )


def nest_reviews_in_pages(
    spark: SparkSession, folder: str, page_size: int = 500
) -> DataFrame:
    """Nest each product's deduplicated reviews into aligned arrays, paginated to bound row size."""
    array_cols = [
        REVIEW_SEQ,
        *(name for name in nesting.REVIEW_LIST_COLUMNS if name != "images_link"),
    ]
    raw = inputs.reviews(spark, folder)
    deduped = materialize(reviews.deduplicate_reviews(raw, [PRODUCT]))
    return nesting.nest_selected_reviews(raw, deduped, page_size, array_cols)


def prepare_for_merge(
    spark: SparkSession, folder: str, page_size: int = 500, output: str | None = None
) -> DataFrame:
    """Write paginated roll-ups of all reviews and all listings, and return them joined."""
    output = output or unique_shared_path(spark, "roll-ups")
    review_pages = nesting.roll_up_reviews(inputs.reviews(spark, folder), page_size)
    listing_pages = nesting.roll_up_listings(inputs.meta(spark, folder), page_size)
    return nesting.merge_roll_ups(
        write_table(review_pages, f"{output}/reviews"),
        write_table(listing_pages, f"{output}/listings"),
    )


def validate_reviews(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine reviews with missing, invalid or orphaned values; return one row per violation."""
    quarantined = intake.validate_reviews(
        inputs.reviews(spark, folder),
        inputs.meta(spark, folder),
        output or unique_shared_path(spark, "validation"),
    )
    return quarantined.select(REVIEW_SEQ, explode("broken_rules").alias("rule_name"))


def cleaning_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows of each input that the cleaning stage keeps or drops, by drop reason."""
    return audit.count_cleaning_outcomes(
        inputs.reviews(spark, folder), inputs.meta(spark, folder)
    )


def dump_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and JSON types found in each category's raw dumps."""
    review_lines, meta_lines = (
        read_table(spark, folder, name, spread=True).withColumn(
            "source_table", lit(name)
        )
        for name in ("review_lines", "meta_lines")
    )
    return audit.profile_field_types(
        review_lines.unionByName(meta_lines), ["source_table", "category"]
    )


def arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize review arrival delays and late arrivals by month."""
    return audit.summarize_arrival_delays(inputs.reviews(spark, folder))


def rating_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each product's listed rating count covered by deduplicated reviews."""
    totals = listings.get_first_listings(inputs.meta(spark, folder), ["total_ratings"])
    return audit.compute_rating_coverage(inputs.kept(spark, folder), totals)


def dedup_whole_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate reviews that match on every raw field, counting occurrences in `copies`."""
    raw = inputs.reviews(spark, folder).drop("received_at")
    return keep_first(raw, REVIEW_SEQ, copies=count("*"))


def fill_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing once per fill mode: `default` (all strings) and `mapped` (by column)."""
    output_cols = [
        PRODUCT,
        "title",
        "store",
        "price",
        "rating_number",
        "features",
        "images",
    ]
    fill_values = {
        "store": brands.UNKNOWN_BRAND,
        "rating_number": 0,
        "features": [],
        "images": [],
        "review_text": "",
    }
    meta = inputs.read_raw_meta(spark, folder)
    default_filled, map_filled = (
        fill_missing(meta, defaults).select(
            META_SEQ, lit(mode).alias("fill_mode"), *output_cols
        )
        for mode, defaults in (("default", None), ("mapped", fill_values))
    )
    return default_filled.unionByName(map_filled)


def meta_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing's trimmed full title, image count, numeric price and rating count."""
    metrics = strip_texts(
        listings.listing_metrics(inputs.meta(spark, folder)), ["product_title"]
    )
    return metrics.select(
        META_SEQ,
        PRODUCT,
        "product_title",
        "image_count",
        "product_price",
        "total_ratings",
    )


def aggregate_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all listings of each product into one row."""
    return listings.aggregate_meta(inputs.meta(spark, folder))


def normalize_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each listing's brand using the curated alias table."""
    meta = listings.normalize_meta_schema(inputs.meta(spark, folder))
    aliases = read_table(spark, folder, "brand_aliases")
    return brands.normalize_brands_with_table(
        meta.select(META_SEQ, PRODUCT, BRAND), aliases
    )


def brand_alias_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely spelling variants of brand names as candidates for the alias table."""
    return brands.find_alias_candidates(inputs.load_catalog(spark, folder, BRAND))


def upsert_product_meta(
    spark: SparkSession, folder: str, batches: int = 3, output: str | None = None
) -> DataFrame:
    """Merge listing inserts, updates and deletes into the product table and return the result."""
    path = f"{output or unique_shared_path(spark, 'listings')}/products"
    table = ProductTable(path, inputs.meta(spark, folder))
    table.merge_feed(read_table(spark, folder, "meta_updates"), batches)
    return table.read().drop("changed_at")
