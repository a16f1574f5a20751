"""Queries on the reviewer-product graph."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from truestars.columns import PRODUCT, USER
from truestars.graph import communities, core, overlap, propagation, rings
from truestars.insights import moderation
from truestars.insights.scenarios import compare_scores_without_users
from truestars.operators.scoring import SCORE_COLUMNS
from truestars.plans import inputs
from truestars.sources.tables import read_table
from truestars.sources.workspace import materialize


def product_reviewer_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that share at least three reviewers, with reviewer set similarity."""
    return overlap.count_shared_reviewers(inputs.graph(spark, folder))


def lockstep_reviewer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find account pairs that reviewed at least three products within 72 hours of each other."""
    return rings.find_lockstep_pairs(inputs.reviews(spark, folder))


def reviewer_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect reviewer rings: connected components of accounts that review in lockstep."""
    return rings.detect_rings(lockstep_reviewer_pairs(spark, folder))


def ring_members(spark: SparkSession, folder: str) -> DataFrame:
    """Find the members of each ring without enumerating all account pairs in large rings."""
    return rings.find_ring_members(inputs.reviews(spark, folder))


def ring_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the products each ring rated and how far its ratings deviate from other users'."""
    deduplicated = materialize(inputs.kept(spark, folder, USER, "user_rating"))
    return rings.find_ring_targets(deduplicated, ring_members(spark, folder))


def scores_without_rings(
    spark: SparkSession, folder: str, as_of: datetime = inputs.DEFAULT_AS_OF
) -> DataFrame:
    """Compare each product's scores with and without reviews by ring members."""
    members = ring_members(spark, folder)
    reviews = inputs.reviews(spark, folder)
    catalog = inputs.load_catalog(spark, folder)
    return compare_scores_without_users(reviews, catalog, members, as_of).select(
        PRODUCT,
        "review_count",
        col("removed_reviews").alias("ring_reviews"),
        *SCORE_COLUMNS,
        *[f"new_{name}" for name in SCORE_COLUMNS],
    )


def moderation_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute abuse signals per deduplicated review and rank those without a verdict by risk."""
    reviews = inputs.reviews(spark, folder, spread=True)
    members = ring_members(spark, folder)
    lexicon = read_table(spark, folder, "sentiment_lexicon")
    signals = moderation.compute_abuse_signals(reviews, lexicon, members)
    return moderation.build_moderation_queue(
        signals, read_table(spark, folder, "moderation_verdicts")
    )


def dense_review_core(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 4-core: the subgraph in which every user and product has at least four edges."""
    return core.compute_k_core(inputs.graph(spark, folder))


def trust_weighted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Jointly estimate reviewer credibility and product ratings."""
    return propagation.compute_trust_weighted_ratings(inputs.reviews(spark, folder))


def suspicion_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate suspicion from accounts with abusive reviews to nearby products and users."""
    verdicts = read_table(spark, folder, "moderation_verdicts")
    return propagation.propagate_suspicion(inputs.reviews(spark, folder), verdicts)


def reviewer_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users and products into densely connected communities."""
    return communities.detect_communities(inputs.graph(spark, folder))
