"""Queries about review timing and reviewer behaviour."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from truestars.columns import USER
from truestars.insights import abuse_leads, reviewers, timeline
from truestars.operators.features import FEATURE_INPUTS
from truestars.operators.products import score_deduplicated_reviews
from truestars.operators.reviews import deduplicate_reviews
from truestars.plans import inputs
from truestars.sources.tables import read_table
from truestars.sources.workspace import materialize
from truestars.streaming import tuning


def daily_review_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a product's review count far exceeded its recent baseline."""
    deduped = inputs.kept(spark, folder, USER, "date_reviewed", "verified_purchases")
    return timeline.daily_bursts(deduped)


def peak_review_window(spark: SparkSession, folder: str) -> DataFrame:
    """Find each product's busiest seven-day window and the share of its reviews in that window."""
    return timeline.find_peak_windows(inputs.kept(spark, folder, "date_reviewed"))


def monthly_rating_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's monthly mean rating with its history and flag sudden shifts."""
    return timeline.detect_monthly_rating_shifts(
        inputs.kept(spark, folder, "date_reviewed", "user_rating")
    )


def review_drilldown(
    spark: SparkSession, folder: str, as_of: datetime = inputs.DEFAULT_AS_OF
) -> DataFrame:
    """Enrich each review with its timeline position, prior rating statistics and product scores."""
    deduped = materialize(
        deduplicate_reviews(inputs.reviews(spark, folder), FEATURE_INPUTS)
    )
    return timeline.build_review_drilldown(
        deduped,
        score_deduplicated_reviews(deduped, inputs.load_catalog(spark, folder), as_of),
    )


def verified_rating_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare verified and unverified ratings per product to detect rating inflation."""
    deduped = inputs.kept(spark, folder, "user_rating", "verified_purchases")
    return reviewers.compute_verified_rating_gap(deduped)


def reviewer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute credibility features per reviewer."""
    return reviewers.build_reviewer_profiles(inputs.reviews(spark, folder))


def product_reviewer_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize reviewer activity per product, including how many reviewed no other product."""
    return reviewers.summarize_reviewer_experience(inputs.graph(spark, folder))


def reviews_near_known_abuse(spark: SparkSession, folder: str) -> DataFrame:
    """Match reviews without a verdict to the nearest abusive review by product and by account."""
    verdicts = read_table(spark, folder, "moderation_verdicts")
    return abuse_leads.find_reviews_near_known_abuse(
        inputs.reviews(spark, folder), verdicts
    )


def closing_delay_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows the hourly stream would treat as late under each of eight watermark delays."""
    return tuning.closing_delay_tradeoff(inputs.reviews(spark, folder))


def rating_alarm_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest nine rating alarm settings, counting all alarms and those that match known abuse."""
    verdicts = read_table(spark, folder, "moderation_verdicts")
    return tuning.alarm_backtest(inputs.reviews(spark, folder), verdicts)
