"""Score the dumps of multiple categories in one run, treating each as an independent dataset."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from truestars.columns import BRAND, DUMP_CATEGORY
from truestars.operators.listings import clean_meta
from truestars.operators.products import score_products
from truestars.rules import DEFAULT_RULES, ScoringRules
from truestars.sources.dumps import META_DUMP, REVIEW_DUMP, Dump, DumpSchema
from truestars.sources.tables import list_partition_folders, replace_partitions
from truestars.sources.workspace import temporary_stages

_LISTING_COLUMNS = ("product_title", BRAND, "product_price", "total_ratings")


def score_categories(
    spark: SparkSession,
    review_folder: str,
    meta_folder: str,
    output: str,
    as_of: datetime,
    selected_categories: Sequence[str] = (),
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Write and return `<output>/scored`; malformed lines go to `<output>/quarantine`.

    The inputs and both outputs are partitioned into `category=<name>` folders. Deduplication,
    the vote cap and the outlier statistics are computed per category, so a run limited to
    `selected_categories` reads and overwrites only those partitions, with the same results for
    them as a full run.
    """
    partition_cols = [DUMP_CATEGORY]
    review_folders, meta_folders = (
        list_partition_folders(spark, folder, DUMP_CATEGORY)
        for folder in (review_folder, meta_folder)
    )
    categories = set(selected_categories) or review_folders.keys() | meta_folders.keys()

    def read_dump(folders: dict[str, str], schema: DumpSchema) -> Dump:
        return Dump(
            spark,
            [folders[name] for name in categories & folders.keys()],
            schema,
            partition_cols,
        )

    with temporary_stages(spark):
        reviews = read_dump(review_folders, REVIEW_DUMP)
        meta = read_dump(meta_folders, META_DUMP)
        malformed_lines = reviews.unreadable_lines().unionByName(
            meta.unreadable_lines()
        )
        replace_partitions(
            malformed_lines, f"{output}/quarantine", DUMP_CATEGORY, categories
        )

        catalog = clean_meta(meta.rows(), _LISTING_COLUMNS, by=partition_cols)
        scored = score_products(reviews.rows(), catalog, as_of, rules, partition_cols)
        return replace_partitions(scored, f"{output}/scored", DUMP_CATEGORY, categories)
