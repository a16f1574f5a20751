"""Build a trie of conversation turns to find shared prefixes and the savings from reusing them.

Conversations are encoded as paths of turn digests to avoid shuffling text. Paths are split into
bounded shards by range partitioning on (path, conv_id), which also spreads out common prefixes and
large groups of duplicates. Each shard builds a local trie, and the few boundary nodes are merged.
Very long conversations are also split into segments, so no task holds all of their turns.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    desc,
    get,
    isnotnull,
    isnull,
    lit,
    row_number,
    size,
    spark_partition_id,
    when,
)

from truestars.llm.trie_paths import build_conversation_paths, lookup_turns
from truestars.llm.trie_shards import PART_SCHEMA, build_shard_nodes
from truestars.operators.ordered import with_preceding_aggregates
from truestars.operators.skew import get_shuffle_partitions
from truestars.sources.workspace import stage

_TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE_COLUMNS = (
    "conv_id",
    "segment",
    "depth",
    "parent_conv_id",
    *_TOTAL_COLUMNS,
    "n_tokens",
)
_DESCENDANT_TOTAL_COLUMNS = ("later_leaves", "later_saved")
_OUTPUT_ROWS = 1 << 16


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of `depth` turns; depth 0 is the root.

    A node's members are the conversations sharing its prefix. It is keyed by `depth` and the
    minimum member `conv_id`, so its text is that conversation's turn at that depth.

    `nodes` also has `parent_conv_id`, `n_convs` (member count), `n_children`, `n_leaves` (leaves in
    its subtree), `n_tokens` (word count of its text) and `saved_tokens` (words in its subtree that
    need not be stored or computed again). `endings` maps a node's `conv_id` and `depth` to the
    `conv_ids` that end there, in ascending order. Long lists are split across multiple rows.
    """

    nodes: DataFrame
    endings: DataFrame

    def nodes_with_turns(self, turns: DataFrame, min_convs: int = 1) -> DataFrame:
        """Return nodes with at least `min_convs` members, joined to their `role` and `text`.

        `turns` must be the rows used to build the trie. The full node set is the corpus with shared
        prefixes deduplicated; nodes with two or more members are candidates for prompt caching.
        Null roles and texts become empty strings, so only the root has null values for them.
        """
        nodes = self.nodes.filter(col("n_convs") >= min_convs)
        join_keys = ["conv_id", "depth"]
        return nodes.join(
            lookup_turns(turns, stage(nodes.select(join_keys))), join_keys, "left"
        )

    def nodes_with_end_digests(self) -> DataFrame:
        """Return nodes with `ends_sha256`, the hex SHA-256 of their comma-joined ending `conv_ids`.

        Partial SHA-256 digests cannot be merged, so each node's rows are hashed sequentially.
        """
        join_keys = ["conv_id", "depth"]

        def compute_digests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, int, str]]:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for node_key, node_rows in groupby(rows, lambda row: row[:2]):
                hasher = hashlib.sha256(next(node_rows)[2].encode())
                for *_, joined_ids in node_rows:
                    hasher.update(f",{joined_ids}".encode())
                yield *node_key, hasher.hexdigest()

        def iter_digest_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = compute_digests(batches)
            while chunk := list(islice(rows, _OUTPUT_ROWS)):
                yield pa.record_batch(
                    list(zip(*chunk)), names=[*join_keys, "ends_sha256"]
                )

        digests = (
            self.endings.repartition(*join_keys)
            .sortWithinPartitions(*join_keys, get("conv_ids", 0))
            .select(*join_keys, array_join(col("conv_ids").cast("array<string>"), ","))
            .mapInArrow(
                iter_digest_batches, "conv_id long, depth long, ends_sha256 string"
            )
        )
        defaults = {"ends_sha256": hashlib.sha256().hexdigest()}
        return self.nodes.join(digests, join_keys, "left").fillna(defaults)


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = 500_000,
    segment_turns: int = 20_000,
) -> PrefixTrie:
    """Build a prefix trie from rows with an integer `conv_id`, a `turn`, a `role` and a `text`.

    Turns are compared by role and full text, treating null as empty. They are ordered by `turn`
    (nulls first), with ties broken by digest. Duplicate rows count as separate turns, and rows with
    a null `conv_id` are ignored. Every `conv_id` in `conversations` is included; those without
    turns end at the root. If there are no conversations, the trie has no root.

    `shard_turns` sets the approximate turns per task and `segment_turns` the turns per row.
    Neither affects the result.
    """
    staged = stage(build_conversation_paths(turns, conversations, segment_turns))
    paths = staged.withColumns(dict.fromkeys(_DESCENDANT_TOTAL_COLUMNS, lit(0)))
    if staged.filter(col("segment") > 0).isEmpty():
        return PrefixTrie(
            *(df.drop("segment") for df in _build_sharded_trie(paths, shard_turns))
        )
    return _build_segmented_trie(
        _add_descendant_totals(paths, shard_turns), shard_turns, segment_turns
    )


def _build_segmented_trie(
    paths: DataFrame, shard_turns: int, segment_turns: int
) -> PrefixTrie:
    """Build the trie of first segments and replace stub nodes with subtrees from later segments."""
    segment, depth = col("segment"), col("depth")
    first_trie = _build_sharded_trie(paths.filter(segment == 0), shard_turns)
    later_trie = _build_sharded_trie(paths.filter(segment > 0), shard_turns)
    nodes, endings = (
        first.union(later.filter(depth > 0))
        for first, later in zip(first_trie, later_trie)
    )
    is_stub = depth > segment_turns
    is_subtree_root = (segment > 0) & (depth == 1)

    def filter_with_absolute_depth(df: DataFrame, condition: Column) -> DataFrame:
        absolute_depth = segment * segment_turns + depth
        return df.filter(condition).withColumn("depth", absolute_depth).drop("segment")

    parents = filter_with_absolute_depth(nodes, is_stub).select(
        "conv_id", "depth", "parent_conv_id"
    )
    subtree_roots = (
        filter_with_absolute_depth(nodes, is_subtree_root)
        .drop("parent_conv_id")
        .join(parents, ["conv_id", "depth"])
    )
    other_nodes = filter_with_absolute_depth(nodes, ~is_stub & ~is_subtree_root)
    return PrefixTrie(
        other_nodes.unionByName(subtree_roots),
        filter_with_absolute_depth(endings, ~is_stub),
    )


def _add_descendant_totals(paths: DataFrame, shard_turns: int) -> DataFrame:
    """Add to each segment the leaf count and saved tokens below its stub node.

    Each subtree of later segments is attributed to its minimum `conv_id`, which is also a member of
    all its ancestors. The subtree replaces a stub that those ancestors already count as one leaf.
    """
    join_keys = ["conv_id", "segment"]
    nodes, _ = _build_sharded_trie(paths.filter(col("segment") > 0), shard_turns)
    subtree_roots = nodes.filter(col("depth") == 1).select(
        *join_keys, "n_leaves", "saved_tokens"
    )
    joined = paths.drop(*_DESCENDANT_TOTAL_COLUMNS).join(
        subtree_roots, join_keys, "left"
    )
    increments = dict(
        zip(_DESCENDANT_TOTAL_COLUMNS, (col("n_leaves") - 1, col("saved_tokens")))
    )
    with_totals = with_preceding_aggregates(
        joined, ["conv_id"], [desc("segment")], increments
    )
    return stage(with_totals.select(paths.columns))


def _build_sharded_trie(
    paths: DataFrame, shard_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and endings of `paths` under one root, with segment-relative depths."""
    total_size = paths.agg(F.sum(size("tokens") + 1)).first()[0] or 0
    num_shards = max(get_shuffle_partitions(paths), -(total_size // -shard_turns))

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty := list(filter(len, batches)):
            yield from build_shard_nodes(pa.Table.from_batches(non_empty)).to_batches(
                _OUTPUT_ROWS
            )

    shard_output = paths.repartitionByRange(num_shards, "path", "conv_id").mapInArrow(
        build_shard, PART_SCHEMA
    )
    shard_nodes = stage(shard_output.withColumn("shard", spark_partition_id()))
    boundary_nodes = stage(
        _reconcile_boundary_nodes(
            shard_nodes.filter(isnotnull("prefix")).drop("ending")
        )
    )

    def resolve_conv_id(df: DataFrame, node_col: str, conv_id_col: str) -> DataFrame:
        """Use the global minimum `conv_id` for boundary nodes, as it may be in another shard."""
        id_lookup = boundary_nodes.select(
            "shard", col("node").alias(node_col), col("conv_id").alias("smallest")
        )
        joined = df.join(id_lookup, ["shard", node_col], "left")
        return joined.withColumn(conv_id_col, coalesce("smallest", conv_id_col))

    interior_nodes = resolve_conv_id(
        shard_nodes.filter(isnull("prefix")), "parent", "parent_conv_id"
    )
    merged_nodes = boundary_nodes.groupBy(
        "conv_id", "segment", "depth", "n_tokens"
    ).agg(
        F.min("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS],
    )
    endings = resolve_conv_id(shard_nodes.filter(size("ending") > 0), "node", "conv_id")
    return (
        interior_nodes.select(*_NODE_COLUMNS).unionByName(merged_nodes),
        endings.select("conv_id", "segment", "depth", col("ending").alias("conv_ids")),
    )


def _reconcile_boundary_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Assign global IDs to partial boundary nodes and adjust their totals to sum across shards.

    Nodes that continue into the next shard form a path from the root. Both shards count the next
    node on that path as a child and each of its turns as a first occurrence. If the last node has
    no child in this shard, it is either not a leaf or is also counted as one by the next shard.
    """
    node_window = Window.partitionBy("prefix")
    resolved = partial_nodes.withColumns(
        {
            "goes_on": col("shard") < F.max("shard").over(node_window),
            "conv_id": F.min("conv_id").over(node_window),
        }
    )
    deepest_first = Window.partitionBy("shard", "goes_on").orderBy(desc("depth"))
    corrections = {
        "n_children": -(row_number().over(deepest_first) > 1).cast("long"),
        "n_leaves": -(F.first("n_children").over(deepest_first) == 0).cast("long"),
        "saved_tokens": F.sum("n_tokens").over(deepest_first),
    }
    corrected = resolved.withColumns(
        {
            name: col(name) + when(col("goes_on"), correction).otherwise(0)
            for name, correction in corrections.items()
        }
    )
    parents = resolved.select("shard", "node", "conv_id").toDF(
        "shard", "parent", "parent_conv_id"
    )
    return corrected.drop("parent_conv_id").join(parents, ["shard", "parent"], "left")
