"""Build and publish all dashboard tables from the raw dumps in a single run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from truestars.columns import BRAND, CATEGORY, PRODUCT
from truestars.insights import content, dashboard
from truestars.jobs.intake import ingest_dumps
from truestars.operators.listings import clean_meta
from truestars.operators.products import score_deduplicated_reviews
from truestars.rules import DEFAULT_RULES, ScoringRules
from truestars.sources import files
from truestars.sources.dumps import Paths
from truestars.sources.tables import write_table
from truestars.sources.workspace import temporary_stages

# Completion marker: stored in the first table a run overwrites, and written after all tables.
_PUBLISHED_MARKER = "product_scores/_PUBLISHED"


def publish_dashboard(
    spark: SparkSession,
    review_paths: Paths,
    meta_paths: Paths,
    lexicon: DataFrame,
    output: str,
    as_of: datetime,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Ingest the dumps once into `<output>/tables`, publish the dashboard and return the overview.

    The published tables are `product_scores`, `brand_confidence`, `brand_breakdown` and `examples`.
    """
    reviews, meta = ingest_dumps(spark, review_paths, meta_paths, f"{output}/tables")
    with temporary_stages(spark):
        deduplicated = dashboard.prepare_example_candidates(reviews)
        scores = score_deduplicated_reviews(
            deduplicated, clean_meta(meta, [BRAND, CATEGORY]), as_of, rules
        )
        scored = write_table(scores, f"{output}/product_scores")
        derived_tables = {
            "brand_confidence": dashboard.aggregate_brand_confidence(scored, rules),
            "brand_breakdown": content.compute_brand_trust(
                reviews, scored.select(PRODUCT, BRAND), lexicon
            ),
            "examples": dashboard.select_examples_with_badges(
                reviews, deduplicated, scored
            ),
        }
        for name, table in derived_tables.items():
            write_table(table, f"{output}/{name}")
    files.touch(spark, f"{output}/{_PUBLISHED_MARKER}")
    return read_overview(spark, output)


def read_overview(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per brand. Raises on an incomplete publish, which could mix loads."""
    if not files.is_file(spark, f"{output}/{_PUBLISHED_MARKER}"):
        raise FileNotFoundError(f"no finished dashboard lies in {output}")
    table_names = ("product_scores", "brand_confidence", "brand_breakdown", "examples")
    return dashboard.build_brand_overview(
        *[spark.read.parquet(f"{output}/{name}") for name in table_names]
    )
