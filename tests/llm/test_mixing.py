"""Check apportionment against sequential Sainte-Lague allocation and verify data mix invariants."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    format_string,
    inline,
    lit,
    spark_partition_id,
)

from tests.builders import create_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import create_documents_df
from truestars.llm import mixing
from truestars.llm.apportionment import (
    allocate_capped_targets,
    sainte_lague,
    shard_quotas,
)
from truestars.llm.mixing import (
    MixConfig,
    mixed_documents,
    repeating_weights,
    add_mix_allocation,
)
from truestars.llm.queries import MIX_RECIPE, source_mix

RECIPE = MixConfig(repeating_weights([5, 2, 1]), shards=4, block_tokens=10)


@pytest.fixture(scope="module")
def docs(spark):
    """Documents from five sources. Word counts in code point order: Z 100, a 1500, z 0, é 200, null 200."""
    rows = [(n, "w " * 25, "ka", "Z") for n in range(4)]
    rows += [(n, "w\n" * (5 + 20 * (n % 2)), "ka", "a") for n in range(100, 200)]
    rows += [(7, None, "ka", "z"), (8, " ", "ka", "a"), (9, "w " * 200, None, "é")]
    return create_documents_df(spark, rows + [(None, "w " * 20, "ka", None)] * 10)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 60)), min_size=1),
    st.integers(0, 150),
)
def test_sainte_lague_matches_sequential_allocation(sources, n_blocks):
    weights, limits = np.array(sources).T
    allocated = np.zeros(len(weights), int)
    for _ in range(n_blocks):
        quotients = weights / (2 * allocated + 1) * (allocated < limits)
        allocated[quotients.argmax()] += quotients.any()
    assert (
        sainte_lague(weights.astype(float), n_blocks, limits).tolist()
        == allocated.tolist()
    )


def test_per_shard_rounding_does_not_drop_small_source():
    quotas = shard_quotas(np.array([97.0, 3.0]), 100, np.array([100, 100]), 10)
    assert quotas.sum(axis=0).tolist() == [10] * 10 and quotas.sum(axis=1).tolist() == [
        97,
        3,
    ]
    assert (
        sainte_lague(np.array([2.0, 1.0]), 3 * 10**10, np.full(2, 10**12))[1] == 10**10
    )


def test_redistributes_excess_until_targets_are_within_caps():
    weights = np.array([5.0, 2.0, 1.0])
    assert allocate_capped_targets(80, weights, np.array([20, 30, 99])).tolist() == [
        20,
        30,
        30,
    ]
    assert allocate_capped_targets(80, weights, np.array([1, 2, 3])).tolist() == [
        1,
        2,
        3,
    ]


def test_blocks_are_full_and_shards_match_quotas(docs, as_if_large):
    rows = add_mix_allocation(docs, RECIPE, "mix").select("source", "mix.*").collect()
    targets = {"Z": 300, "a": 2000 - 300 - 600 - 550, "z": 0, "é": 600, None: 550}
    assert (
        len(rows) == docs.count()
        and {row.source: row.target for row in rows} == targets
    )

    tokens_by_source = Counter()
    tokens_by_block = Counter()
    for row in rows:
        assert (
            row.taken
            == sum(span.end - span.start for span in row.spans)
            <= 3 * row.size
        )
        assert all(0 <= span.start < span.end <= row.size for span in row.spans)
        tokens_by_source[row.source] += row.taken
        for span in row.spans:
            tokens_by_block[row.source, span.block, span.shard] += span.end - span.start
    assert dict(tokens_by_source) == targets and set(tokens_by_block.values()) == {10}
    assert Counter(shard for _, _, shard in tokens_by_block) == dict.fromkeys(
        range(4), 50
    )
    for (source, _), quota in Counter(
        (source, shard) for source, _, shard in tokens_by_block
    ).items():
        assert quota == pytest.approx(targets[source] / 40, abs=1)


@pytest.mark.parametrize("hot_size", [1000, 1 << 20])
def test_small_sources_end_in_partial_block_at_any_corpus_size(spark, hot_size):
    rows = [(n, str(hot_size), "ka", "hot") for n in range(512)]
    docs = create_documents_df(
        spark, rows + [(-1, "100", "ka", None), (-2, "1300", "ka", "rare")]
    )
    allocation_df = add_mix_allocation(
        docs, replace(RECIPE, block_tokens=2048), "mix", col("text").cast("long")
    )
    small_source_rows = (
        allocation_df.filter("doc_id < 0").select("source", "mix.*").collect()
    )
    assert {row.source: row.taken for row in small_source_rows} == {
        None: 300,
        "rare": 3900,
    }

    spans_by_block = allocation_df.select("source", inline("mix.spans")).groupBy(
        "source", "block", "shard"
    )
    blocks_df = spans_by_block.agg(F.sum(col("end") - col("start")).alias("tokens"))
    n_blocks = round((512 * hot_size + 1400 - 300) / 2048)
    expected = [(None, 300, 1), ("rare", 2048, 1), ("rare", 1852, 1)]
    expected += [("hot", 2048, n_blocks - 2)]
    assert_same_rows(blocks_df.groupBy("source", "tokens").count(), expected)


def test_keeps_documents_from_source_smaller_than_one_block(spark):
    docs = create_documents_df(
        spark, ["w " * 1000] * 20 + [(-1, "w " * 100, "ka", "rare")]
    )
    mixed_df = mixed_documents(docs, replace(RECIPE, block_tokens=2048))
    assert mixed_df.filter("source = 'rare'").count() == 3


def test_handles_high_source_cardinality(spark):
    docs = spark.range(120_000).select(
        col("id").alias("doc_id"),
        lit("w " * 8).alias("text"),
        format_string("site-%06d", "id").alias("source"),
    )
    allocation = (
        add_mix_allocation(docs, RECIPE, "mix")
        .select("doc_id", "mix.*")
        .toArrow()
        .sort_by("doc_id")
    )
    assert allocation["target"].to_pylist() == [15, 6, 3] * 40_000
    assert allocation["taken"].to_pylist() == [20, 6, 3] * 20_000 + [10, 6, 3] * 20_000
    spans_by_source = enumerate(allocation["spans"].to_pylist())
    blocks = {
        (source, span["block"], span["shard"])
        for source, spans in spans_by_source
        for span in spans
    }
    assert Counter(shard for _, _, shard in blocks) == dict.fromkeys(range(4), 35_000)


def test_supports_and_validates_callable_weights(docs):
    last_source_config = MixConfig(lambda sources: [0] * (len(sources) - 1) + [1])
    assert collect_rows(
        mixed_documents(docs, last_source_config).groupBy("source").count()
    ) == [(None, 30)]
    with pytest.raises(ValueError, match="not negative"):
        add_mix_allocation(docs, MixConfig(repeating_weights([1, -1])), "mix")


def test_allocation_depends_on_seed_but_not_partitioning(docs):
    def collect_allocation(df, seed):
        return collect_rows(
            add_mix_allocation(df, replace(RECIPE, seed=seed), "mix").select(
                "doc_id", "mix"
            )
        )

    baseline = collect_allocation(docs, 0)
    assert set(map(repr, collect_allocation(docs, 1))) != set(map(repr, baseline))
    session = docs.sparkSession.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    assert_same_rows(
        collect_allocation(session.createDataFrame(docs.toArrow()).repartition(3), 0),
        baseline,
    )


def test_upsampling_repeats_whole_documents_and_preserves_columns(docs):
    docs = docs.withColumns(
        dict.fromkeys(["_mix", "_SIZE", "_place", "size"], lit("mine"))
    )
    mixed_df = mixed_documents(docs, MixConfig({"Z": 1, "é": 1, None: 1}, budget=0.4))
    assert mixed_df.columns == docs.columns
    counts_df = mixed_df.groupBy("source", "_mix", "_SIZE").count()
    assert_same_rows(
        counts_df,
        [(s, "mine", "mine", n) for s, n in (("Z", 10), ("é", 1), (None, 13))],
    )


def test_output_is_partitioned_by_shard(docs):
    mixed_df = mixed_documents(docs, RECIPE, "shard").withColumn(
        "partition", spark_partition_id()
    )
    assert_same_rows(
        mixed_df.select("shard", "partition").distinct(),
        [(n // 2, n) for n in range(8)],
    )


def test_shard_quotas_control_sampled_token_count(docs, monkeypatch):
    def zero_last_shard_quota(*args):
        return shard_quotas(*args) * [1, 1, 1, 0]

    monkeypatch.setattr(mixing, "shard_quotas", zero_last_shard_quota)
    assert (
        add_mix_allocation(docs, RECIPE, "mix").agg(F.sum("mix.taken")).first()[0]
        == 1500
    )


def test_sampling_is_deterministic_for_rows_differing_only_in_extra_columns(spark):
    def collect_sampled_tags(tags):
        rows = [(1, "w " * 10, "web", {"tag": tag}) for tag in tags]
        docs = create_df(
            spark,
            "doc_id long, text string, source string, extra map<string,int>",
            rows,
        )
        return collect_rows(
            mixed_documents(docs, replace(RECIPE, budget=0.5)).select("extra.tag")
        )

    assert_same_rows(
        collect_sampled_tags(range(20)), collect_sampled_tags(reversed(range(20)))
    )


def test_handles_empty_input_and_null_text(spark):
    assert (
        add_mix_allocation(create_documents_df(spark, []), RECIPE, "mix").collect()
        == []
    )
    allocation_df = add_mix_allocation(
        create_documents_df(spark, [None]), RECIPE, "mix"
    ).select("mix.*")
    assert collect_rows(allocation_df) == [(0, 0, 0.0, 0, ())]


def test_sample_mix_matches_sequential_allocation(spark, sample_tables):
    allocation_df = source_mix(spark, sample_tables)
    block_tokens = MIX_RECIPE.block_tokens
    totals_df = allocation_df.groupBy("source", "source_size", "target").agg(
        F.sum("size"), F.sum("taken")
    )
    sources, source_sizes, targets, sizes, sampled_tokens = map(
        np.array, zip(*sorted(collect_rows(totals_df)))
    )
    weights = np.resize([5, 2, 1], len(sources))
    assert (source_sizes == sizes).all()
    assert targets == pytest.approx(sizes.sum() * weights / weights.sum())

    rounded_targets = np.rint(targets)
    limits = np.ceil(3 * sizes / block_tokens)
    allocated = np.zeros(len(sources), int)
    n_blocks = round(rounded_targets.sum() / block_tokens)
    quotas = Counter()
    for shard in range(MIX_RECIPE.shards):
        while allocated.sum() < n_blocks * (shard + 1) // MIX_RECIPE.shards:
            source_index = np.lexsort(
                [
                    -limits,
                    -rounded_targets,
                    -rounded_targets / (2 * allocated + 1) * (allocated < limits),
                ]
            )[0]
            allocated[source_index] += 1
            quotas[str(sources[source_index]), shard] += 1
    grouped_spans = allocation_df.select("source", inline("spans")).groupBy(
        "source", "shard"
    )
    assert_same_rows(
        grouped_spans.agg(count_distinct("block")), [(*k, n) for k, n in quotas.items()]
    )
    assert (sampled_tokens == allocated * block_tokens).all() and (
        abs(sampled_tokens - targets) < block_tokens
    ).all()
