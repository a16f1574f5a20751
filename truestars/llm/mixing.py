"""Mix data sources to target weights using fixed-size token blocks.

Each source's documents are shuffled with a seed, concatenated, repeated for several epochs and
split into blocks. Sainte-Laguë apportionment, with the budgeted blocks as seats and the source
targets as votes, assigns each source an integer number of blocks per shard. Quotas are filled from
the start of the source's shuffled stream, so no document repeats until all have been used. A
seeded permutation assigns blocks to shards.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    asc_nulls_last,
    ceil,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    rint,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from truestars.llm.apportionment import capped_target_column, shard_quotas
from truestars.llm.batches import (
    as_lists,
    as_struct,
    offsets,
    parent_indices,
    concat_ranges,
    row_hash,
    unique_column_name,
)
from truestars.llm.words import word_count
from truestars.operators.ordered import with_preceding_aggregates
from truestars.operators.skew import get_shuffle_partitions
from truestars.sources.workspace import stage

_SPANS_TYPE = "array<struct<shard:bigint,block:bigint,start:bigint,end:bigint>>"
_APPORTIONMENT_COLUMNS = ("class", "blocks", "turn", "shift")


@dataclass(frozen=True)
class _RepeatingWeights:
    pattern: tuple[float, ...]


# A mapping from source name to weight, the result of `repeating_weights`, or a callable that maps
# all source names (sorted, nulls last) to weights. Only the callable collects names to the driver.
Weights = (
    Mapping[str | None, float]
    | _RepeatingWeights
    | Callable[[Sequence[str | None]], Sequence[float]]
)


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling `budget` times the total tokens, capped at `max_epochs` per source.

    Sources missing from `weights` are excluded. Blocks hold `block_tokens` tokens, so a source
    deviates from its target by about half a block. A source ends in a partial block only if it
    reaches the epoch limit or its entire target is smaller than one block.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 3
    shards: int = 64
    block_tokens: int = 128
    seed: int = 0


@dataclass(frozen=True)
class Allocation:
    """Member counts and per-shard quotas for each class of sources with equal vote and limit.

    Seats are apportioned per class, then assigned round-robin to its members. The class count
    stays small even with many sources, because n distinct integer votes require n * n / 2 tokens.
    """

    classes: pa.Table
    members: np.ndarray
    quotas: np.ndarray
    strides: np.ndarray
    block_tokens: int

    @classmethod
    def of(cls, sources: DataFrame, config: MixConfig) -> "Allocation":
        """Apportion each shard's blocks among sources, given their `vote` and block `limit`.

        Rounding would drop sources whose vote is smaller than a block. Each gets one partial
        block instead, and a separate apportionment distributes these across the shards.
        """
        class_counts = sources.groupBy("vote", "limit").count().toArrow()
        classes = class_counts.sort_by(
            [("vote", "descending"), ("limit", "descending")]
        )
        votes, limits, members = (column.to_numpy() for column in classes.columns)
        is_small = votes < config.block_tokens
        seats = round((votes * members)[~is_small].sum() / config.block_tokens)
        quotas = shard_quotas(votes * ~is_small, seats, limits, config.shards, members)
        quotas += shard_quotas(
            votes * is_small, members.sum(), is_small, config.shards, members
        )

        rng = np.random.default_rng(config.seed)
        blocks = quotas.sum(axis=1) // members
        strides = np.array(
            [_random_coprime(n * (n + 1), rng) for n in blocks.tolist()], np.int64
        )
        return cls(classes.drop("count"), members, quotas, strides, config.block_tokens)

    def with_blocks(self, sources: DataFrame) -> DataFrame:
        """Add each source's `class` and its `blocks` count, assigned round-robin by `turn`."""
        class_stats = (
            np.arange(len(self.members)),
            self.members,
            self.quotas.sum(axis=1),
        )
        names = [*self.classes.column_names, "class", "members", "seats"]
        table = pa.table([*self.classes.columns, *class_stats], names=names)
        joined = sources.join(
            sources.sparkSession.createDataFrame(table), ["vote", "limit"]
        )
        return joined.withColumn(
            "blocks", expr("(seats - turn + members - 1) div members")
        )

    def spans(self, positions: pa.Array, sizes: pa.Array) -> pa.Array:
        """Return each document's token spans in the selected blocks, given its stream position."""
        fields = {
            field.name: positions.field(field.name).to_numpy()
            for field in positions.type
        }
        start = fields["start"]
        stop = fields["stop"]
        size = sizes.to_numpy()
        epoch_size = np.maximum(fields["size"], 1)
        epochs = np.where(size > 0, np.maximum(-((start - stop) // epoch_size), 0), 0)
        doc_idx = parent_indices(epochs)
        begin = start[doc_idx] + epoch_size[doc_idx] * concat_ranges(
            np.zeros_like(epochs), epochs
        )
        end = np.minimum(begin + size[doc_idx], stop[doc_idx])

        first_block = begin // self.block_tokens
        block_counts = (end - 1) // self.block_tokens - first_block + 1
        copy_idx = parent_indices(block_counts)
        block = concat_ranges(first_block, block_counts)
        source_fields = (
            fields[name][doc_idx[copy_idx]] for name in _APPORTIONMENT_COLUMNS
        )
        flat_spans = as_struct(
            shard=self._shard_of(block, *source_fields),
            block=block,
            start=np.maximum(block * self.block_tokens - begin[copy_idx], 0),
            end=np.minimum((block + 1) * self.block_tokens, end[copy_idx])
            - begin[copy_idx],
        )
        return as_lists(flat_spans, np.bincount(doc_idx[copy_idx], minlength=len(size)))

    def _shard_of(self, block: np.ndarray, *source_fields: np.ndarray) -> np.ndarray:
        class_id, blocks, rank, shift = source_fields
        seat = (block * self.strides[class_id] + shift) % blocks * self.members[
            class_id
        ] + rank
        first_seat = offsets(self.quotas.sum(axis=1))[class_id]
        quota_idx = np.searchsorted(self.quotas.cumsum(), first_seat + seat, "right")
        return quota_idx % self.quotas.shape[1]


def repeating_weights(pattern: Sequence[float]) -> Weights:
    """Return weights that cycle through `pattern` in source name order."""
    return _RepeatingWeights(tuple(pattern))


def add_mix_allocation(
    docs: DataFrame, config: MixConfig, name: str, size: Column | None = None
) -> DataFrame:
    """Add a struct column `name` describing the tokens sampled from each row.

    Its fields are `size` (default: the word count of `text`), `source_size`, the source's `target`,
    `taken` (sampled tokens, including repeats) and `spans`. Each span covers one block and holds
    its `shard`, its index within the source, and the token range [`start`, `end`).

    Each source fills its allocated blocks, truncating only the document at the end of the last
    one. Null is a valid source, null text has no tokens, and duplicate rows count as separate
    documents, ordered by a hash of all columns. The result therefore depends on the seed but not
    on partitioning. Apportionment ties are broken by larger vote, then by name with nulls last.
    Skewed sources are split into buckets that are sorted in parallel. Source count is unlimited.
    """
    size = word_count("text") if size is None else zeroifnull(size).cast("long")
    key_col, size_col, order_col, info_col = (
        unique_column_name(docs, s) for s in ("place", "size", "order", "info")
    )
    shuffle_key = xxhash64(lit(config.seed), "doc_id", "text")
    bucket = shiftright(
        order_col, 64 - (4 * get_shuffle_partitions(docs)).bit_length()
    ).alias("bucket")
    source = col("source").cast("string").alias("source")
    bucketed = docs.withColumns({size_col: size, order_col: shuffle_key})
    bucketed = bucketed.withColumn(key_col, struct(source, bucket))

    buckets = stage(
        bucketed.groupBy(col(key_col).alias("place")).agg(F.sum(size_col).alias("size"))
    )
    sources = _compute_source_shares(buckets, config)
    allocation = Allocation.of(sources, config)
    bucket_offsets = _compute_bucket_offsets(
        buckets, allocation.with_blocks(sources), config
    ).toDF(key_col, info_col)
    bucket_window = Window.partitionBy(key_col).orderBy(order_col, row_hash(docs))
    preceding_rows = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    start = col(info_col)["start"] + zeroifnull(F.sum(size_col).over(preceding_rows))
    with_offsets = bucketed.join(bucket_offsets, key_col).withColumn(
        info_col, col(info_col).withField("start", start)
    )

    info = col(info_col)
    spans = arrow_udf(allocation.spans, _SPANS_TYPE)(info, size_col)
    sampled_tokens = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    mix = struct(
        col(size_col).alias("size"),
        info["size"].alias("source_size"),
        info["target"].alias("target"),
        sampled_tokens.alias("taken"),
        spans.alias("spans"),
    )
    return with_offsets.withColumn(name, mix).drop(
        key_col, size_col, order_col, info_col
    )


def mixed_documents(
    docs: DataFrame, config: MixConfig, shard: str | None = None
) -> DataFrame:
    """Return one full row of `docs` per sampled occurrence, partitioned by shard.

    Each occurrence is assigned to the shard of the block containing its middle token, so a
    truncated document is included if at least half of it is sampled. Partitions follow shard
    order, and each shard spans several if the session has more shuffle partitions than `config`
    has shards. If given, `shard` names an output column for the shard ID.
    """
    mix_col = unique_column_name(docs, "mix")
    span_col = unique_column_name(docs, "use")
    midpoint = shiftright(col(mix_col)["size"] - 1, 1)
    midpoint_spans = F.filter(
        col(mix_col)["spans"],
        lambda span: (span.start <= midpoint) & (midpoint < span.end),
    )
    exploded = (
        add_mix_allocation(docs, config, mix_col)
        .withColumn(span_col, explode(midpoint_spans))
        .drop(mix_col)
    )

    shard_id = col(span_col)["shard"]
    sort_key = xxhash64(lit(config.seed), "source", span_col)
    partitions_per_shard = -(get_shuffle_partitions(docs) // -config.shards)
    partition_id = (
        shard_id * partitions_per_shard + pmod(sort_key, partitions_per_shard)
    ).cast("int")
    sharded = exploded.repartitionById(
        config.shards * partitions_per_shard, partition_id
    ).sortWithinPartitions(sort_key)
    return (sharded.withColumn(shard, shard_id) if shard else sharded).drop(span_col)


def _compute_source_shares(buckets: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `size`, `target`, `vote`, `limit` and rank in its class (`turn`)."""
    sizes = buckets.groupBy("place.source").agg(F.sum("size").alias("size"))
    weighted = stage(_add_weights(sizes, config.weights))
    budget = config.budget * (weighted.agg(F.sum("size")).first()[0] or 0)
    max_tokens = config.max_epochs * col("size")
    target = capped_target_column(weighted, budget, col("weight"), max_tokens)
    shares = (
        weighted.withColumn("target", target)
        .withColumn("vote", rint("target").cast("long"))
        .withColumn("limit", ceil(max_tokens / config.block_tokens))
        .withColumn(
            "shift", shiftrightunsigned(xxhash64(lit(config.seed), "source"), 24)
        )
    )
    by_name = [asc_nulls_last("source")]
    return stage(
        with_preceding_aggregates(shares, ["vote", "limit"], by_name, {"turn": lit(1)})
    )


def _add_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    by_name = col("source").asc_nulls_last()
    if isinstance(weights, _RepeatingWeights):
        pattern = _validate_weights(weights.pattern).tolist()
        numbered = with_preceding_aggregates(sizes, [], [by_name], {"number": lit(1)})
        pattern_idx = (col("number") % len(pattern)).cast("int")
        return numbered.withColumn("weight", lit(pattern)[pattern_idx]).drop("number")
    if callable(weights):
        names = sizes.orderBy(by_name).toArrow()["source"].to_pylist()
        weights = dict(zip(names, weights(names), strict=True))
    columns = {
        "name": pa.array(list(weights), pa.string()),
        "weight": _validate_weights(weights.values()),
    }
    weight_lookup = sizes.sparkSession.createDataFrame(pa.table(columns))
    joined = sizes.join(weight_lookup, col("source").eqNullSafe(col("name")), "left")
    return joined.select(*sizes.columns, zeroifnull("weight").alias("weight"))


def _validate_weights(weights: Iterable[float]) -> np.ndarray:
    values = np.fromiter(weights, float)
    if not np.all(np.isfinite(values) & (values >= 0)):
        raise ValueError("weights must be finite and not negative")
    return values


def _compute_bucket_offsets(
    buckets: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each bucket's offset in its source's token stream, with that source's allocation."""
    source_window = Window.partitionBy("place.source").orderBy("place.bucket")
    bucket_offsets = buckets.select(
        "place", (F.sum("size").over(source_window) - col("size")).alias("start")
    )
    joined = bucket_offsets.join(sources, col("place.source").eqNullSafe(col("source")))
    block_tokens = least("vote", lit(config.block_tokens))
    stop = least(col("blocks") * block_tokens, col("size") * config.max_epochs)
    info = struct(
        "start", "size", "target", stop.alias("stop"), *_APPORTIONMENT_COLUMNS
    )
    return stage(joined.select("place", info.alias("info")))


def _random_coprime(modulus: int, rng: np.random.Generator) -> int:
    """Return a random stride coprime to `modulus`, so that it visits every residue."""
    stride = int(rng.integers(1, 1 << 20))
    while math.gcd(stride, max(modulus, 1)) != 1:
        stride += 1
    return stride
