"""Main batch job: build cleaned and scored product tables from raw dumps.

Both tables have exactly one row per product. Review-level values are stored in a companion
`<table>_reviews` table as aligned arrays, with one row per product and page.
"""

import hashlib
import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from truestars.operators.brands import DEFAULT_ALIASES
from truestars.operators.nesting import PAGE
from truestars.operators.stages import (
    ProductTables,
    clean_product_tables,
    score_nested_products,
    score_product_tables,
)
from truestars.rules import DEFAULT_RULES, ScoringRules
from truestars.sources import files
from truestars.sources.dumps import Paths, fingerprint_files, read_dump_pair
from truestars.sources.tables import is_complete, write_table
from truestars.sources.workspace import temporary_stages

log = logging.getLogger(__name__)

# Limits rows to a few megabytes: nearly every product fits in one, and none is too big for a task.
DEFAULT_PAGE_SIZE = 10_000

# The marker is written last, so it also confirms that products and pages come from the same run.
_LINEAGE_MARKER_PREFIX = "_ORIGIN_"


def score_dumps(
    spark: SparkSession,
    review_paths: Paths,
    meta_paths: Paths,
    output: str,
    as_of: datetime,
    page_size: int = DEFAULT_PAGE_SIZE,
    rules: ScoringRules = DEFAULT_RULES,
    aliases: Mapping[str, str] = DEFAULT_ALIASES,
) -> DataFrame:
    """Write `<output>/cleaned` and `<output>/scored`, and return the scored products."""
    cleaned_path = f"{output}/cleaned"
    clean_dumps(
        spark, review_paths, meta_paths, cleaned_path, page_size, rules, aliases
    )
    return score_cleaned_table(spark, cleaned_path, f"{output}/scored", as_of, rules)


def clean_dumps(
    spark: SparkSession,
    review_paths: Paths,
    meta_paths: Paths,
    cleaned_path: str,
    page_size: int = DEFAULT_PAGE_SIZE,
    rules: ScoringRules = DEFAULT_RULES,
    aliases: Mapping[str, str] = DEFAULT_ALIASES,
) -> None:
    """Overwrite the cleaned table, unless it is complete and built from these files and settings.

    A malformed line, or an input without product keys, fails the job before anything is
    overwritten. Input files are ordered by name.
    """
    inputs = [
        fingerprint_files(spark, review_paths),
        fingerprint_files(spark, meta_paths),
    ]
    inputs += [page_size, rules.vote_cap_quantile, sorted(aliases.items())]
    lineage_id = hashlib.sha256(repr(inputs).encode()).hexdigest()
    marker_path = f"{cleaned_path}/{_LINEAGE_MARKER_PREFIX}{lineage_id}"
    if is_complete(spark, pages_path(cleaned_path)) and files.is_file(
        spark, marker_path
    ):
        log.info("Resuming from the cleaned table in %s", cleaned_path)
        return
    with temporary_stages(spark):
        reviews, meta = read_dump_pair(spark, review_paths, meta_paths)
        tables = clean_product_tables(reviews, meta, page_size, rules, aliases)
        _write_product_tables(tables, cleaned_path, lineage_id)


def score_cleaned_table(
    spark: SparkSession,
    cleaned_path: str,
    scored_path: str,
    as_of: datetime,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Score a stored cleaned table, overwrite the scored table, and return its products.

    The reviews may be stored in a companion pages table or as arrays in the table itself.
    """
    cleaned = spark.read.parquet(cleaned_path)
    if PAGE in cleaned.columns:
        tables = ProductTables.from_pages(cleaned)
    elif "review_text" not in cleaned.columns and files.matching(
        spark, pages_path(cleaned_path)
    ):
        tables = read_product_tables(spark, cleaned_path)
    else:
        return write_table(score_nested_products(cleaned, as_of, rules), scored_path)
    scored = score_product_tables(tables, as_of, rules)
    return _write_product_tables(scored, scored_path, "scores")


def read_product_tables(spark: SparkSession, table_path: str) -> ProductTables:
    """Read a cleaned or scored table and its review pages; one run must have completed both."""
    if not files.matching(spark, f"{table_path}/{_LINEAGE_MARKER_PREFIX}*"):
        raise FileNotFoundError(f"the job that writes {table_path} has not finished")
    return ProductTables(
        spark.read.parquet(table_path), spark.read.parquet(pages_path(table_path))
    )


def pages_path(table_path: str) -> str:
    """Return the path of the review pages for the product table at `table_path`."""
    return f"{table_path.rstrip('/')}_reviews"


def _write_product_tables(
    tables: ProductTables, table_path: str, lineage_id: str
) -> DataFrame:
    # Write products first to remove the previous run's marker before its pages are overwritten.
    products = write_table(tables.products, table_path)
    write_table(tables.pages, pages_path(table_path))
    files.touch(
        products.sparkSession, f"{table_path}/{_LINEAGE_MARKER_PREFIX}{lineage_id}"
    )
    return products
