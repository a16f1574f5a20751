"""Queries that fit a model. Supervised ones also write their predictions and holdout metrics."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from truestars.columns import PRODUCT
from truestars.jobs.reports import write_report
from truestars.learning import abuse, biases, profiles, text_models
from truestars.plans import inputs
from truestars.sources.tables import read_table, write_table
from truestars.sources.workspace import unique_shared_path


def _write_with_metrics(
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    output: str | None,
) -> DataFrame:
    output = output or unique_shared_path(predictions.sparkSession, "model")
    saved_predictions = write_table(predictions, f"{output}/predictions")
    write_report(evaluate(saved_predictions), f"{output}/held_out_quality")
    return saved_predictions


def learn_review_sentiment(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict every review's sentiment with a model trained on the annotated reviews."""
    labels = read_table(spark, folder, "sentiment_labels")
    predictions = text_models.predict_sentiment(
        inputs.reviews(spark, folder, spread=True), labels
    )
    return _write_with_metrics(predictions, text_models.recall_per_class, output)


def learn_rating_from_text(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict each deduplicated review's star rating from its text and flag mismatches."""
    predictions = text_models.predict_rating(inputs.reviews(spark, folder))
    return _write_with_metrics(predictions, text_models.rating_error, output)


def learn_suspicious_reviews(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train on moderation verdicts to predict how likely each review is paid or coordinated."""
    verdicts = read_table(spark, folder, "moderation_verdicts")
    predictions = abuse.predict_abuse(
        inputs.reviews(spark, folder, spread=True), verdicts
    )
    return _write_with_metrics(predictions, abuse.held_out_auc, output)


def learn_rating_biases(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust ratings for reviewer bias and small sample sizes."""
    return biases.fit_rating_biases(inputs.reviews(spark, folder))


def learn_product_segments(
    spark: SparkSession,
    folder: str,
    as_of: datetime = inputs.DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Cluster products into six reliability segments and write each segment's size and means."""
    segmented = profiles.segment_products(inputs.scored(spark, folder, as_of))
    path = f"{output or unique_shared_path(spark, 'model')}/segments"
    write_report(profiles.summarize_segments(segmented), path)
    return segmented.select(PRODUCT, "segment_no", "distance")


def learn_product_anomalies(
    spark: SparkSession, folder: str, as_of: datetime = inputs.DEFAULT_AS_OF
) -> DataFrame:
    """Detect products that are multivariate outliers, even if no single feature is unusual."""
    return profiles.detect_product_anomalies(inputs.scored(spark, folder, as_of))
