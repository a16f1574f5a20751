"""Reviewer overlap and Jaccard similarity between products."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from truestars.columns import PRODUCT, USER
from truestars.graph.links import ReviewGraph
from truestars.graph.overlap_join import MIN_SHARED, OverlapJoin
from truestars.sources.workspace import materialize

# A pair at the similarity threshold is expected to have this many reviewers in both signatures.
# It is missed only if it has fewer than three, a false negative rate of about 0.3%.
_EXPECTED_SIGNATURE_OVERLAP = 10


def _build_reviewer_sets(graph: ReviewGraph) -> tuple[DataFrame, DataFrame]:
    memberships = graph.links.select(
        col(PRODUCT).alias("owner"), col(USER).alias("item")
    )
    return memberships, memberships.groupBy("owner").agg(count("*").alias("total"))


def _jaccard(overlap_col: str, size_a_col: str, size_b_col: str) -> Column:
    return col(overlap_col) / (col(size_a_col) + col(size_b_col) - col(overlap_col))


def count_shared_reviewers(graph: ReviewGraph) -> DataFrame:
    """Return all product pairs sharing at least three reviewers, with their Jaccard similarity."""
    memberships, totals = _build_reviewer_sets(graph)
    output_cols = [
        "product_a",
        "product_b",
        "shared_reviewers",
        "reviewers_a",
        "reviewers_b",
    ]
    pairs = OverlapJoin(memberships).pairs(totals).toDF(*output_cols)
    return pairs.withColumn(
        "jaccard", _jaccard("shared_reviewers", "reviewers_a", "reviewers_b")
    )


def find_similar_products(
    graph: ReviewGraph, min_similarity: float = 0.3, min_reviewers: int = 5
) -> DataFrame:
    """Find product pairs whose reviewer sets have Jaccard similarity of at least `min_similarity`.

    A product's MinHash signature holds its few dozen lowest-hash reviewers, so similar products
    have overlapping signatures. Candidate pairs must share two signature reviewers and are then
    verified against the full sets, so false negatives are possible but false positives are not.
    """
    if 2 * min_reviewers * min_similarity / (1 + min_similarity) <= MIN_SHARED - 1:
        raise ValueError(
            f"such products need not share {MIN_SHARED} reviewers; raise a minimum"
        )
    memberships, totals = _build_reviewer_sets(graph)
    signatures = _build_minhash_signatures(
        graph, totals.filter(col("total") >= min_reviewers), min_similarity
    )
    pairs = OverlapJoin(signatures, crowd_factor=0).candidates()

    exact_join = OverlapJoin(memberships)
    for key in ("smaller", "larger"):
        set_sizes = totals.select(
            "owner", struct("total", "owner").alias(f"sized_{key}")
        )
        pairs = exact_join.with_owner_values(pairs, set_sizes, key)
    # Reorder by full set size, since a smaller signature does not imply fewer reviewers.
    small, large = (func("sized_smaller", "sized_larger") for func in (least, greatest))
    size_filtered = pairs.filter(
        small["total"] / large["total"] >= min_similarity
    ).select(
        small["owner"].alias("smaller"),
        large["owner"].alias("larger"),
        small["total"].alias("smaller_total"),
        large["total"].alias("larger_total"),
    )
    scored_pairs = exact_join.count_shared(size_filtered).select(
        least("smaller", "larger").alias("product_a"),
        greatest("smaller", "larger").alias("product_b"),
        _jaccard("shared", "smaller_total", "larger_total").alias("approx_jaccard"),
    )
    return scored_pairs.filter(col("approx_jaccard") >= min_similarity)


def _build_minhash_signatures(
    graph: ReviewGraph, totals: DataFrame, min_similarity: float
) -> DataFrame:
    """Sample the lowest-hash reviewers of each product in `totals` using a hash threshold."""
    signature_size = math.ceil(_EXPECTED_SIGNATURE_OVERLAP / min_similarity)
    normalized_hash = shiftrightunsigned(xxhash64(USER), 11) / 2.0**53
    edges = graph.attach(PRODUCT, totals.toDF(PRODUCT, "total"))
    sampled = edges.filter(normalized_hash * col("total") < signature_size)
    return materialize(sampled.select(PRODUCT, USER).toDF("owner", "item"))
