"""Build near-duplicate groups from links between nodes, each representing identical rows."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from truestars.graph.components import connected_components
from truestars.operators.skew import salted_join
from truestars.sources.workspace import stage

BLOCK_LINKS = 1_000_000


class UnionFind:
    """Union-find over a fixed set of nodes. Its size does not depend on the number of links."""

    def __init__(self, nodes: np.ndarray):
        self.nodes, self._slots = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self.nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of nodes, given as indices into the array passed to the constructor."""
        a = self._roots[self._slots[left]]
        b = self._roots[self._slots[right]]
        while (unmerged := a != b).any():
            a, b = a[unmerged], b[unmerged]
            np.minimum.at(self._roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            a, b = self._roots[a], self._roots[b]

    @property
    def roots(self) -> np.ndarray:
        """The smallest node in the same component, for each entry in `nodes`."""
        return self.nodes[self._roots]


def find_connected_components(
    links_df: DataFrame, block_links: int = BLOCK_LINKS
) -> DataFrame:
    """Map each endpoint in a materialised table of (`node`, `root`) links to its component `root`.

    Each task runs union-find on a range partition of about `block_links` links. Only nodes shared
    between partitions go through the slower graph contraction, which takes several passes.
    """
    num_partitions = max(1, math.ceil(links_df.count() / block_links))
    partitioned_df = links_df.select("node", "root").repartitionByRange(
        num_partitions, "root", "node"
    )
    local_roots_df = stage(
        partitioned_df.mapInArrow(_find_block_roots, "node long, root long")
    )
    if num_partitions == 1:
        return local_roots_df
    min_roots_df = stage(
        local_roots_df.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    root_links_df = local_roots_df.join(min_roots_df, "node").filter(
        col("root") != col("lowest")
    )
    merged_df = connected_components(
        stage(root_links_df.select("root", "lowest").distinct())
    )
    resolved_df = salted_join(
        min_roots_df, merged_df.toDF("lowest", "merged"), ["lowest"], "left"
    )
    return resolved_df.select("node", coalesce("merged", "lowest").alias("root"))


def assign_component_ids(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return nodes with duplicates or links, with their component's smallest id as `component_id`.

    `nodes_df` has one row per `node`, with its number of `copies` and its `first_id`. Unlinked
    single-row nodes, usually the majority, are dropped to keep the join back to the input small.
    """
    with_roots_df = nodes_df.join(find_connected_components(links_df), "node", "left")
    duplicates_df = with_roots_df.filter(col("root").isNotNull() | (col("copies") > 1))
    members_df = stage(duplicates_df.withColumn("root", coalesce("root", "node")))
    component_ids_df = members_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return stage(
        salted_join(members_df, stage(component_ids_df), ["root"], spread_by=["node"])
    )


def _find_block_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.column_stack([batch["node"], batch["root"]]).ravel() for batch in batches
    ]
    if endpoints:
        union_find = UnionFind(np.concatenate(endpoints))
        source_indices = np.arange(0, sum(map(len, endpoints)), 2)
        union_find.link(source_indices, source_indices + 1)
        yield pa.record_batch({"node": union_find.nodes, "root": union_find.roots})
