"""Check the sharded prefix trie against a brute-force reference. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when

from tests.builders import create_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, build_reference_trie
from truestars.llm.prefix_trie import build_prefix_trie
from truestars.llm.trie_paths import build_conversation_paths

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def build_trie(spark, conversations, **options):
    rows = [
        (c, n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    conv_ids_df = create_df(
        spark, "conv_id long", [(conv_id,) for conv_id in conversations]
    )
    return build_prefix_trie(
        create_df(spark, TURN_SCHEMA, rows), conv_ids_df, **options
    )


def get_nodes_with_digests(trie):
    return trie.nodes_with_end_digests().drop("n_tokens")


@pytest.mark.parametrize("shard_turns", [40, 10**6])
def test_branching_conversations_match_reference_at_any_shard_size(spark, shard_turns):
    rng = random.Random(shard_turns)
    turn_choices = [("user", "hi"), ("user", "a b c"), ("assistant", "hi")]
    conversations = {
        conv_id: rng.choices(
            turn_choices, [8, 2, 1], k=rng.choice([0, 1, 2, 3, 7, 8, 9, 17])
        )
        for conv_id in rng.sample(range(-500, 500), 300)
    }
    trie = build_trie(spark, conversations, shard_turns=shard_turns)
    assert_same_rows(get_nodes_with_digests(trie), build_reference_trie(conversations))


def test_large_duplicate_group_is_split_across_shards_and_merged(spark, as_if_large):
    shared_prefix = [("system", "be kind"), ("user", "one two three")]
    conversations = {
        n: shared_prefix + [("assistant", f"no {n}")] * (n % 3 == 0) for n in range(900)
    }
    trie = build_trie(spark, conversations)
    assert_same_rows(get_nodes_with_digests(trie), build_reference_trie(conversations))
    group_sizes = collect_rows(
        trie.endings.filter("depth = 2").select("conv_id", F.size("conv_ids"))
    )
    assert {conv_id for conv_id, _ in group_sizes} == {0}
    assert (
        sum(size for _, size in group_sizes) == 600
        and max(size for _, size in group_sizes) < 300
    )


def test_finds_branch_points_after_long_shared_prefixes(spark):
    shared_prefix = [("user", f"turn {n % 5}") for n in range(700)]
    conversations = {
        1: shared_prefix + [("user", "x")],
        2: shared_prefix,
        3: shared_prefix[:513] + shared_prefix,
    }
    conversations |= {4: shared_prefix[:1]} | {
        n: shared_prefix[:600] for n in range(5, 40)
    }
    assert_same_rows(
        get_nodes_with_digests(build_trie(spark, conversations)),
        build_reference_trie(conversations),
    )


@pytest.mark.parametrize("segment_turns", [1, 4])
def test_segmented_conversations_match_reference(spark, segment_turns):
    rng = random.Random(segment_turns)
    turn_choices = [("user", "hi"), ("user", "a b c"), ("assistant", "")]
    conversations = {
        conv_id: rng.choices(
            turn_choices, [12, 1, 1], k=rng.choice([0, 1, 3, 4, 5, 8, 9, 12, 21])
        )
        for conv_id in rng.sample(range(-500, 500), 200)
    }
    # Cover identical segments in a different order, and a shared suffix after different prefixes.
    x = turn_choices[:1] * 4
    y = [turn_choices[0], *turn_choices[1:2] * 3]
    conversations |= {600: x + x + y + x, 601: x + y + x + x, 602: y + x + y + x}
    trie = build_trie(
        spark, conversations, shard_turns=300, segment_turns=segment_turns
    )
    assert_same_rows(get_nodes_with_digests(trie), build_reference_trie(conversations))


def test_skewed_conversation_is_split_across_rows(spark, as_if_large):
    conv_id = when(col("id") % 3 > 0, -1).otherwise(col("id")).alias("conv_id")
    turn_with_ties = nullif(col("id") % 500, lit(1)).alias("turn")
    turns_df = spark.range(3000).select(
        conv_id, turn_with_ties, lit("user").alias("role")
    )
    paths_df = build_conversation_paths(
        turns_df.withColumn("text", lit("a b")), turns_df, segment_turns=100
    )
    token_counts = [row[0] for row in collect_rows(paths_df.select("tokens"))]
    assert len(token_counts) == 1000 + 20 and max(map(len, token_counts)) == 101
    assert sum(map(sum, token_counts)) == 2 * 3000


def test_compares_turns_by_role_and_full_text(spark):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + "!"] * 2
    conversations = {n: [("user", text)] for n, text in enumerate(texts)}
    conversations |= {100: [("us", "erone")], 101: [(None, "one")], 102: [("", "one")]}
    null_filled = {
        c: [(r or "", t or "") for r, t in turns] for c, turns in conversations.items()
    }
    assert_same_rows(
        get_nodes_with_digests(build_trie(spark, conversations)),
        build_reference_trie(null_filled),
    )


def test_turns_sort_nulls_first_with_deterministic_tie_breaking(spark):
    rows = [
        (1, 0, "user", "b"),
        (1, None, "user", "a"),
        (2, 1, "user", "a"),
        (2, 2, "user", "b"),
    ]
    rows += [
        (3, 0, "user", "x"),
        (3, 0, "user", "y"),
        (4, 5, "user", "y"),
        (4, 5, "user", "x"),
    ]
    rows += [(5, 0, "user", "z")] * 2 + [(None, 0, "user", "nobody's")]
    conflicting_columns_df = create_df(
        spark, f"{TURN_SCHEMA}, step int, path int, depth int", rows
    )
    texts_by_conv = {1: "ab", 2: "ab", 3: "xy", 4: "xy", 5: "zz"}
    expected = build_reference_trie(
        {c: [("user", text) for text in texts] for c, texts in texts_by_conv.items()}
    )
    assert_same_rows(
        get_nodes_with_digests(build_prefix_trie(conflicting_columns_df)), expected
    )


def test_nodes_with_turns_returns_shared_role_and_text(spark, as_if_large):
    rng = random.Random(8)
    turn_choices = [
        ("user", "hi"),
        ("assistant", "hi"),
        (None, None),
        ("user", "long " * 5000),
    ]
    conversations = {
        c: rng.choices(turn_choices, [8, 2, 1, 1], k=rng.randrange(6))
        for c in range(150)
    }
    rows = [
        (c, n or None, *t)
        for c, turns in conversations.items()
        for n, t in enumerate(turns)
    ]
    conversations[-1] = [("user", "twice")] * 2
    rows += [(-1, 0, "user", "twice")] * 2 + [(None, 0, "user", "nobody's")]
    turns_df = create_df(
        spark, f"{TURN_SCHEMA}, digest int, depth int", rng.sample(rows, len(rows))
    )
    null_filled = {
        c: [(r or "", t or "") for r, t in turns] for c, turns in conversations.items()
    }
    expected = [
        (conv_id, depth, n_convs, *[(None, None), *null_filled[conv_id]][depth])
        for conv_id, depth, _, n_convs, *_ in build_reference_trie(null_filled)
    ]
    trie = build_prefix_trie(
        turns_df, create_df(spark, "conv_id long", zip(null_filled))
    )
    turn_columns = ["role", "text"]
    for min_convs in (1, 2, 1000):
        nodes_df = trie.nodes_with_turns(turns_df, min_convs).select(
            "conv_id", "depth", "n_convs", *turn_columns
        )
        assert_same_rows(nodes_df, [node for node in expected if node[2] >= min_convs])


def test_empty_input_has_no_nodes_and_empty_conversations_have_only_root(spark):
    assert get_nodes_with_digests(build_trie(spark, {})).isEmpty()
    empty_conversations = {n: [] for n in range(8, 30)}
    assert_same_rows(
        get_nodes_with_digests(build_trie(spark, empty_conversations)),
        build_reference_trie(empty_conversations),
    )
