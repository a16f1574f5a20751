"""Encode conversations as paths of turn digests, with a bounded number of turns per row.

Long conversations are split into segments. The first digest of each later segment hashes the whole
prefix up to that turn, so segments share a trie node if and only if their conversations do. Every
non-final segment ends in a stub, a copy of the next turn with a zero token count, which records
that the segment's last node has a child.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    overlay,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from truestars.llm.trie_shards import DIGEST_BYTES
from truestars.llm.words import word_count
from truestars.operators.ordered import with_preceding_aggregates
from truestars.operators.skew import salted_join
from truestars.sources.workspace import stage

# A segment's prefix is identified by sums of digest chunks: chunk count and hex digits per chunk.
_SUMS, _SUM_DIGITS = 3, 15


def build_conversation_paths(
    turns: DataFrame, conversations: DataFrame | None, segment_turns: int
) -> DataFrame:
    """Return the concatenated digest `path` and `tokens` per `conv_id` and zero-based `segment`."""
    steps = stage(_build_steps(turns, conversations))
    lengths = steps.groupBy("conv_id").agg(count("*").alias("length"))
    oversized = lengths.filter(col("length") > segment_turns)
    if oversized.isEmpty():
        return _collect_paths(steps, lit(0))
    joined = stage(
        salted_join(steps, stage(oversized), ["conv_id"], "left", spread_by=["step"])
    )
    short_paths = _collect_paths(joined.filter(isnull("length")), lit(0))
    return short_paths.unionByName(
        _build_segmented_paths(joined.dropna().drop("length"), segment_turns)
    )


def lookup_turns(turns: DataFrame, positions: DataFrame) -> DataFrame:
    """Look up the `role` and `text` for each `conv_id` and one-based `depth` in `positions`.

    Only digests are sorted, and only for the requested conversations. Texts are then deduplicated
    and joined by digest, so each is fetched once regardless of how often it occurs.
    """
    join_keys = ["conv_id", "depth"]
    conv_ids = positions.select("conv_id").distinct()
    steps = salted_join(
        _build_steps(turns, None),
        conv_ids,
        ["conv_id"],
        "left_semi",
        spread_by=["step"],
    )
    numbered = with_preceding_aggregates(
        stage(steps), ["conv_id"], ["step"], {"place": lit(1)}
    )
    digests = numbered.select(
        "conv_id", (col("place") + 1).alias("depth"), "step.digest"
    )
    texts = turns.select(*_turn_columns()).toDF("role", "text", "digest").distinct()
    matched = salted_join(
        stage(digests.join(positions, join_keys, "left_semi")), texts, ["digest"]
    )
    return matched.select(*join_keys, "role", "text")


def _turn_columns() -> tuple[Column, Column, Column]:
    """Return a turn's role and text, with nulls as empty strings, and their combined digest."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    digest = _digest(concat(octet_length(role).cast("string"), lit(":"), role, text))
    return role, text, digest


def _build_steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Build a `step` struct per turn, sortable by turn, plus a null one per listed conversation."""
    _, text, digest = _turn_columns()
    step = struct(
        "turn", digest.alias("digest"), word_count(text).cast("int").alias("tokens")
    )
    steps = turns.select("conv_id", step.alias("step"))
    if conversations is not None:
        conv_ids = conversations.select("conv_id").distinct()
        steps = steps.unionByName(conv_ids, allowMissingColumns=True)
    return steps.dropna(subset="conv_id").withColumn(
        "conv_id", col("conv_id").cast("long")
    )


def _collect_paths(steps: DataFrame, segment: Column) -> DataFrame:
    path = unhex(array_join("steps.digest", "")).alias("path")
    return (
        steps.groupBy("conv_id", segment.cast("long").alias("segment"))
        .agg(sort_array(collect_list("step")).alias("steps"))
        .select("conv_id", "segment", path, "steps.tokens")
    )


def _build_segmented_paths(steps: DataFrame, segment_turns: int) -> DataFrame:
    """Build segmented paths for long conversations, numbering their turns in parallel."""
    position, step = col("place"), col("step")
    numbered = with_preceding_aggregates(
        steps, ["conv_id"], ["step"], {"place": lit(1)}
    )
    is_segment_start = (position > 0) & (position % segment_turns == 0)
    stub_flags = when(is_segment_start, lit([0, 1])).otherwise(lit([0]))
    is_stub = col("is_stub")
    with_stubs = numbered.withColumn("is_stub", explode(stub_flags)).withColumn(
        "step",
        struct(
            position, "step.digest", (step["tokens"] * (1 - is_stub)).alias("tokens")
        ),
    )
    segment = call_function("div", position, lit(segment_turns)) - is_stub
    return _chain_segment_digests(_collect_paths(with_stubs, segment))


def _chain_segment_digests(paths: DataFrame) -> DataFrame:
    """Replace the first digest of each later segment with a digest of all preceding segments.

    This also covers the segment's own first turn, which is the stub of the previous segment.
    """
    digest = sha2(concat_ws(":", "segment", sha2("path", 256)), 256)
    parts = (substring(digest, 1 + n * _SUM_DIGITS, _SUM_DIGITS) for n in range(_SUMS))
    sums = {
        f"sum{n}": conv(part, 16, 10).cast("decimal(28,0)")
        for n, part in enumerate(parts)
    }
    prefix = unhex(_digest(concat_ws(":", *sums)))
    chained = when(col("segment") > 0, overlay("path", prefix, 1)).otherwise(
        col("path")
    )
    with_prefix_sums = with_preceding_aggregates(paths, ["conv_id"], ["segment"], sums)
    return with_prefix_sums.withColumn("path", chained).drop(*sums)


def _digest(text: Column) -> Column:
    return substring(sha2(text, 256), 1, 2 * DIGEST_BYTES)
