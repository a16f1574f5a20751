"""Queries about review content: text richness, duplicates, sentiment and the trust score."""

from pyspark.sql import DataFrame, SparkSession

from truestars.columns import BRAND, PRODUCT, USER
from truestars.insights import content, sentiment
from truestars.plans import inputs
from truestars.sources.tables import read_table


def _reviews(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.reviews(spark, folder, spread=True)


def _read_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sentiment_lexicon")


def review_content_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each deduplicated review's text richness and flag short or duplicate texts."""
    return content.review_quality(_reviews(spark, folder)).drop(USER)


def product_content_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how much of each product's review text is short, duplicated or rich."""
    return content.aggregate_product_quality(
        content.review_quality(_reviews(spark, folder))
    )


def copied_review_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Find texts posted by multiple accounts, which per-user deduplication does not remove."""
    return content.find_cross_user_duplicate_texts(_reviews(spark, folder))


def lexicon_sentiment_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each deduplicated review's lexicon-based sentiment with its star rating."""
    return sentiment.compare_lexicon_sentiment(
        _reviews(spark, folder), _read_lexicon(spark, folder)
    )


def label_rating_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between annotated sentiment labels and star ratings per product."""
    labels = read_table(spark, folder, "sentiment_labels")
    return sentiment.compute_label_consistency(inputs.reviews(spark, folder), labels)


def weighted_trust_score(
    spark: SparkSession,
    folder: str,
    weights: content.TrustWeights = content.EQUAL_WEIGHTS,
) -> DataFrame:
    """Score each product from 0 to 1 on reviewer diversity, content richness and consistency."""
    quality = content.review_quality(
        _reviews(spark, folder), _read_lexicon(spark, folder)
    )
    return content.compute_trust_scores(quality, PRODUCT, weights)


def brand_trust_breakdown(
    spark: SparkSession,
    folder: str,
    weights: content.TrustWeights = content.EQUAL_WEIGHTS,
) -> DataFrame:
    """Compute the 0-1 trust score and its components over each brand's pooled reviews."""
    brands = inputs.load_catalog(spark, folder, BRAND)
    return content.compute_brand_trust(
        _reviews(spark, folder), brands, _read_lexicon(spark, folder), weights
    )
