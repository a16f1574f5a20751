"""Queries for product features, outlier flags, and the confidence and reliability scores."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, count_if, lit

from truestars.analyst.sensitivity import compute_brand_sensitivity
from truestars.columns import BRAND, PRODUCT, REVIEW_SEQ, USER
from truestars.functions.times import utc_day
from truestars.insights import scenarios
from truestars.jobs.batch import score_cleaned_table
from truestars.jobs.history import backfill_scores
from truestars.jobs.incremental import ScoreStore
from truestars.operators import features, products, scoring
from truestars.operators.listings import get_first_listings
from truestars.operators.outliers import cap_votes_and_flag_outliers, flag_outliers
from truestars.operators.refinement import refine
from truestars.operators.scoring import SCORE_COLUMNS
from truestars.operators.skew import find_hot_keys
from truestars.plans import inputs
from truestars.sources.workspace import materialize, unique_shared_path

_DEFAULT_SNAPSHOT_DATES = tuple(date(year, 1, 1) for year in range(2020, 2026))


def product_scores(
    spark: SparkSession, folder: str, as_of: datetime = inputs.DEFAULT_AS_OF
) -> DataFrame:
    """Return each product's features and the confidence and reliability scores of its rating."""
    return inputs.scored(spark, folder, as_of)


def product_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rating count, mean, standard deviation, skewness and kurtosis per product."""
    deduplicated = inputs.kept(spark, folder, "user_rating")
    return features.aggregate_by_product(deduplicated, **features.rating_aggregates())


def product_time_features(
    spark: SparkSession, folder: str, as_of: datetime = inputs.DEFAULT_AS_OF
) -> DataFrame:
    """Compute review age, recency and velocity per product."""
    deduplicated = inputs.kept(spark, folder, "date_reviewed")
    return features.aggregate_by_product(
        deduplicated, **features.time_aggregates(as_of)
    )


def product_reviewer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate verified purchases, distinct reviewers and repeat reviewers per product."""
    deduplicated = inputs.kept(spark, folder, USER, "verified_purchases")
    return features.aggregate_by_product_with_reviewers(
        deduplicated, **features.verified_aggregates()
    )


def product_outlier_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Cap vote totals and flag products that are outliers by mean rating or by votes."""
    flagged = cap_votes_and_flag_outliers(
        materialize(inputs.product_totals(spark, folder))
    )
    return flagged.select(
        PRODUCT, "raw_votes", "helpful_votes", "avg_rating", *scoring.OUTLIER_FLAGS
    )


def review_count_outliers(
    spark: SparkSession, folder: str, methods: Sequence[str] = ("zscore", "iqr", "none")
) -> DataFrame:
    """Flag review count outliers, returning one row per product and detection method."""
    counts = materialize(features.aggregate_by_product(inputs.kept(spark, folder)))
    flagged_dfs = [
        flag_outliers(counts, "review_count", "is_outlier", method).select(
            PRODUCT, lit(method).alias("outlier_method"), "review_count", "is_outlier"
        )
        for method in methods
    ]
    return reduce(DataFrame.unionByName, flagged_dfs)


def attach_product_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each deduplicated review with its product's review count and mean rating."""
    hot_keys = find_hot_keys(inputs.reviews(spark, folder), [PRODUCT])
    return features.attach_product_stats(
        inputs.kept(spark, folder, USER, "user_rating"), hot_keys
    )


def confidence_breakdown(
    spark: SparkSession, folder: str, as_of: datetime = inputs.DEFAULT_AS_OF
) -> DataFrame:
    """Break down each product's scores into rewards, penalties and the reliability rule applied."""
    return scoring.confidence_breakdown(inputs.scored(spark, folder, as_of)).select(
        PRODUCT,
        *scoring.GAINS,
        *scoring.PENALTIES,
        "confidence_score",
        "reliability_rule",
        "reliability_score",
    )


def refine_products(
    spark: SparkSession, folder: str, as_of: datetime = inputs.DEFAULT_AS_OF
) -> DataFrame:
    """Run the refinement stage on a flat product table, where all refinement rules apply."""
    deduplicated = inputs.kept(
        spark,
        folder,
        "user_rating",
        "date_reviewed",
        "verified_purchases",
        "helpful_votes",
    )
    product_stats = features.aggregate_by_product(
        deduplicated,
        avg_rating=avg("user_rating"),
        verified_purchases=count_if("verified_purchases"),
        helpful_votes=F.sum("helpful_votes"),
        **features.time_aggregates(as_of),
    )
    listings = get_first_listings(inputs.meta(spark, folder), [BRAND, "product_price"])
    return refine(materialize(product_stats.join(listings, PRODUCT))).select(
        *listings.columns,
        "price_unavailable",
        "review_count",
        "avg_rating",
        "verified_ratio",
        "helpful_votes",
        "confidence_score",
        "low_volume_flag",
        "recent_review_ratio",
        "review_velocity",
    )


def score_single_reviews(
    spark: SparkSession, folder: str, as_of: datetime = inputs.DEFAULT_AS_OF
) -> DataFrame:
    """Apply the scoring rules per deduplicated review instead of per product."""
    scored = products.score_single_reviews(
        inputs.reviews(spark, folder), inputs.load_catalog(spark, folder), as_of
    )
    return scored.select(
        REVIEW_SEQ,
        PRODUCT,
        "helpful_votes",
        "verified_purchases",
        "avg_rating",
        *SCORE_COLUMNS,
    )


def score_review_bundles(
    spark: SparkSession,
    folder: str,
    as_of: datetime = inputs.DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Compute features and scores for nested reviews with missing or unequal-length arrays."""
    scored_path = f"{output or unique_shared_path(spark, 'bundles')}/scored"
    scored = score_cleaned_table(
        spark, f"{folder}/review_bundles.parquet", scored_path, as_of
    )
    return scored.select("bundle_id", PRODUCT, *products.SCORED_COLUMNS)


def score_history(
    spark: SparkSession,
    folder: str,
    dates: Sequence[date] = _DEFAULT_SNAPSHOT_DATES,
    output: str | None = None,
) -> DataFrame:
    """Backfill point-in-time scores, using only the reviews received by each snapshot date."""
    path = f"{output or unique_shared_path(spark, 'history')}/snapshots"
    history = backfill_scores(
        inputs.reviews(spark, folder), inputs.load_catalog(spark, folder), dates, path
    )
    return history.select(
        "as_of_date",
        PRODUCT,
        "review_count",
        "avg_rating",
        "review_age_days",
        *SCORE_COLUMNS,
        "previous_confidence",
    )


def score_backtest(
    spark: SparkSession, folder: str, dates: Sequence[date] = _DEFAULT_SNAPSHOT_DATES
) -> DataFrame:
    """Backtest whether products scored as reliable had stable ratings over the following year."""
    return scenarios.backtest(
        inputs.reviews(spark, folder), inputs.load_catalog(spark, folder), dates
    )


def scores_without_bursts(
    spark: SparkSession, folder: str, as_of: datetime = inputs.DEFAULT_AS_OF
) -> DataFrame:
    """Compare each product's scores with and without the reviews from its burst days."""
    reviews = inputs.reviews(spark, folder)
    catalog = inputs.load_catalog(spark, folder)
    return scenarios.compare_scores_without_bursts(reviews, catalog, as_of).select(
        PRODUCT,
        "review_count",
        "burst_days",
        col("removed_reviews").alias("burst_reviews"),
        *SCORE_COLUMNS,
        *[f"new_{name}" for name in SCORE_COLUMNS],
    )


def dedup_key_impact(
    spark: SparkSession, folder: str, as_of: datetime = inputs.DEFAULT_AS_OF
) -> DataFrame:
    """Compute each product's scores with reviews deduplicated by user, text and product."""
    return scenarios.compute_dedup_key_impact(
        inputs.reviews(spark, folder), inputs.load_catalog(spark, folder), as_of
    )


def score_sensitivity_in_sql(
    spark: SparkSession, folder: str, as_of: datetime = inputs.DEFAULT_AS_OF
) -> DataFrame:
    """Use SQL to measure how each brand's scores change when one threshold is halved or doubled."""
    return compute_brand_sensitivity(inputs.scored(spark, folder, as_of, BRAND))


def refresh_scores_incrementally(
    spark: SparkSession,
    folder: str,
    as_of: datetime = inputs.DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Merge the reviews into a score store, one batch per year received, oldest first."""
    reviews = inputs.reviews(spark, folder)
    store = ScoreStore(
        output or unique_shared_path(spark, "scores"),
        inputs.load_catalog(spark, folder),
        as_of,
    )
    year_received = F.year(utc_day("received_at"))
    years = reviews.agg(collect_set(year_received)).first()[0] or [as_of.year]
    for year in sorted(years):
        bounds = [
            bound.replace(year=year, tzinfo=UTC)
            for bound in (datetime.min, datetime.max)
        ]
        store.apply(str(year), reviews.filter(col("received_at").between(*bounds)))
    return store.scores().select(
        PRODUCT,
        "review_count",
        "avg_rating",
        "unique_users",
        "helpful_votes",
        *SCORE_COLUMNS,
    )
