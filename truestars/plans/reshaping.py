"""Queries that transform text and array columns row by row, or join listings to reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, col, lit

from truestars.columns import META_SEQ, PRODUCT, REVIEW_SEQ, USER
from truestars.functions import lists, text
from truestars.operators import merging
from truestars.operators.columnwise import align_lists, map_columns, normalize_texts
from truestars.operators.listings import (
    get_first_listings,
    normalize_meta_schema,
    extract_description_text,
)
from truestars.operators.reviews import normalize_review_schema
from truestars.plans import inputs
from truestars.sources.tables import read_table


def normalize_review_text(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each review's title and body to lowercase plain text without HTML."""
    raw_reviews = inputs.read_raw_reviews(spark, folder, spread=True).select(
        REVIEW_SEQ, "title", "text"
    )
    text_columns = ["review_title", "review_text"]
    return normalize_texts(raw_reviews.toDF(REVIEW_SEQ, *text_columns), text_columns)


def remove_special_chars(spark: SparkSession, folder: str) -> DataFrame:
    """Remove everything except ASCII letters, digits and whitespace from each review's text."""
    plain_text = text.remove_special_chars("text").alias("plain_text")
    return inputs.read_raw_reviews(spark, folder, spread=True).select(
        REVIEW_SEQ, plain_text
    )


def normalize_feature_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each listing's feature bullets to lowercase plain text, preserving positions."""
    meta = normalize_meta_schema(inputs.meta(spark, folder, spread=True))
    return normalize_texts(
        meta.select(META_SEQ, PRODUCT, "product_features"), ["product_features"]
    )


def normalize_broken_markup(spark: SparkSession, folder: str) -> DataFrame:
    """Extract plain text from seller descriptions, which often contain malformed HTML."""
    return extract_description_text(inputs.meta(spark, folder, spread=True))


def align_list_columns(
    spark: SparkSession, folder: str, target_length: int = 5
) -> DataFrame:
    """Truncate or pad each bundle's user, text and date arrays to `target_length`."""
    list_columns = [USER, "review_text", "date_reviewed"]
    bundles = align_lists(
        read_table(spark, folder, "review_bundles"), list_columns, target_length
    )
    return bundles.select(
        "bundle_id",
        PRODUCT,
        *(name for name in list_columns if name in bundles.columns)
    )


def parse_date_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each bundle's date strings to timestamps (null if invalid) and add the earliest."""
    bundles = read_table(spark, folder, "review_bundles")
    dates = bundles.select("bundle_id", col("date_reviewed").alias("parsed_dates"))
    parsed = map_columns(dates, ["parsed_dates"], lists.to_timestamp_list)
    return parsed.withColumn("first_date", array_min("parsed_dates"))


def collapse_list_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the verified count, vote total and rating list for both bundles and single reviews."""
    conversions = {
        "verified_purchases": ("verified_count", lists.collapse_to_int),
        "helpful_votes": ("vote_total", lists.collapse_to_sum),
        "user_rating": ("ratings", lists.to_number_list),
    }

    def collapse_table(table_name: str, id_column: str) -> DataFrame:
        df = normalize_review_schema(read_table(spark, folder, table_name))
        collapsed_columns = [
            convert(col(source), df.schema[source].dataType).alias(target)
            for source, (target, convert) in conversions.items()
        ]
        return df.select(
            lit(table_name).alias("source_table"),
            col(id_column).alias("row_id"),
            *collapsed_columns
        )

    return collapse_table("review_bundles", "bundle_id").unionByName(
        collapse_table("reviews", REVIEW_SEQ)
    )


def merge_reviews_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each raw review to all raw listings of its product."""
    reviews = inputs.read_raw_reviews(spark, folder)
    meta = inputs.read_raw_meta(spark, folder)
    return merging.merge_reviews_meta(reviews, meta).select(
        REVIEW_SEQ,
        META_SEQ,
        PRODUCT,
        USER,
        "helpful_vote",
        "title_x",
        "title_y",
        "store",
        "price",
    )


def merge_and_align(
    spark: SparkSession, folder: str, target_length: int = 3
) -> DataFrame:
    """Join each review to its product's first listing and align array lengths for export."""
    product_list_columns = ["product_features", "product_images"]
    products = get_first_listings(
        inputs.meta(spark, folder), ["product_title", *product_list_columns]
    )
    list_columns = ["images_link", *product_list_columns]
    reviews = normalize_review_schema(inputs.reviews(spark, folder))
    merged = merging.merge_and_align(reviews, products, list_columns, target_length)
    return merged.select(REVIEW_SEQ, PRODUCT, "product_title", *list_columns)
