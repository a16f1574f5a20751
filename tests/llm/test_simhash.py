"""Test SimHash fingerprints, Hamming search and grouping against brute-force references."""

import itertools
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, create_map, lit
from xxhash import xxh64_intdigest

from tests.builders import evaluate_expression, create_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    brute_force_components,
)
from truestars.llm import pigeonhole
from truestars.llm.groups import find_connected_components
from truestars.llm.queries import near_duplicate_documents
from truestars.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from truestars.sources.tables import read_table
from truestars.sources.workspace import stage


def plain_simhash(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def generate_clustered_hashes():
    """Generate random hashes, chains with 3 to 5 bit flips per step, and a cluster sharing 40 bits."""
    rng = random.Random(1)
    hashes = [rng.getrandbits(64) for _ in range(150)]
    for _ in range(450):
        flipped_bits = rng.sample(range(64), rng.randint(3, 5))
        hashes.append(rng.choice(hashes) ^ sum(1 << bit for bit in flipped_bits))
    hashes += [hashes[0] ^ rng.getrandbits(24) for _ in range(300)]
    return np.unique(np.array(hashes, np.uint64).view(np.int64))


def create_hashes_df(spark, hashes):
    return create_df(spark, "node long", zip(hashes.tolist()))


def test_simhash_matches_reference_on_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "a tie of two shingles"]
    actual = evaluate_expression(spark, simhash, "string", texts)
    assert [value % 2**64 for value in actual] == list(map(plain_simhash, texts))
    assert evaluate_expression(spark, simhash, "string", [None]) == [0]


def test_sample_document_groups_match_brute_force(spark, sample_tables):
    docs = sorted(
        collect_rows(
            read_table(spark, sample_tables, "documents").select("doc_id", "text")
        )
    )
    hashes = [plain_simhash(text) for _, text in docs]
    roots = brute_force_components(
        len(docs), lambda a, b: (hashes[a] ^ hashes[b]).bit_count() <= 4
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", docs[root][0], docs[root][0] == doc_id)
        for (doc_id, _), fingerprint, root in zip(docs, hashes, roots)
    ]
    assert_same_rows(near_duplicate_documents(spark, sample_tables), expected)


@pytest.mark.parametrize(
    "max_distance, partitions, block_rows",
    [(4, 2, 5000), (4, 3, 200), (4, 5, 100), (3, 4, 5000)],
)
def test_hamming_search_components_match_brute_force(
    spark, monkeypatch, max_distance, partitions, block_rows
):
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: partitions)
    hashes = generate_clustered_hashes()
    adjacency = (
        np.bitwise_count((hashes[:, None] ^ hashes).view(np.uint64)) <= max_distance
    )
    roots = brute_force_components(len(hashes), lambda a, b: adjacency[a, b])
    expected = np.column_stack([hashes, hashes[roots]])[adjacency.sum(axis=1) > 1]
    links_df = pigeonhole.find_hamming_links(
        create_hashes_df(spark, hashes), max_distance, block_rows
    )
    assert_same_rows(find_connected_components(stage(links_df)), expected.tolist())


def test_dense_cluster_skips_shared_bit_partitions(spark):
    hashes = generate_clustered_hashes()
    search = pigeonhole.fit_search(create_hashes_df(spark, hashes), 4)
    dense_cluster = hashes[(hashes[:, None] >> 24 == hashes >> 24).sum(axis=1) > 200]
    thresholds = search.thresholds(dense_cluster)
    assert min(search.partitions[0]) >= 24
    assert (thresholds[0] == -1).mean() > 0.5
    assert (thresholds.sum(axis=0) == 4 - len(search.partitions) + 1).all()


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).exponential(size=(3, 50, 5)).cumsum(axis=2)
    valid_choices = [
        choice
        for choice in itertools.product(range(-1, 5), repeat=3)
        if sum(choice) == 2
    ]
    for hash_index, actual in enumerate(pigeonhole.allocate_thresholds(costs).T):
        total_costs = {
            c: sum(costs[p, hash_index, t] for p, t in enumerate(c) if t >= 0)
            for c in valid_choices
        }
        assert tuple(actual) == min(total_costs, key=total_costs.get)


def test_bit_partition_count_decreases_with_corpus_size():
    assert [pigeonhole.partition_count(10**power, 4) for power in (3, 7, 11)] == [
        5,
        3,
        2,
    ]


def test_merges_components_across_blocks(spark, as_if_large):
    chain = [(n + 1, n) for n in range(200)]
    star = [(n, 1000) for n in range(1001, 1200)]
    links_df = create_df(spark, "node long, root long", [*chain, *star, (2001, 2000)])
    sizes_df = (
        find_connected_components(links_df, block_links=100)
        .groupBy("root")
        .agg(F.min("node"), count("*"))
    )
    assert_same_rows(sizes_df.drop("root"), [(0, 201), (1000, 200), (2000, 2)])


def test_deduplication_handles_edge_cases_and_skew(spark, as_if_large):
    text = generate_prose(1, 3000)
    rows = [(n, text, "ka", "web") for n in range(10, 70)]
    rows += [(5, f"{text} more", None, None), (None, text.upper(), "ka", "web")]
    rows += [
        (1, None, "ka", "web"),
        (2, " ", "ka", "web"),
        (None, generate_prose(2), "ka", "web"),
    ]
    rows += [(3, generate_prose(3), "ka", "web")] * 3 + [
        (3, generate_prose(4), "ka", "web")
    ]
    conflicting_columns = {
        name: lit("mine") for name in ("node", "_row", "count", "leads", "a.b")
    }
    docs = create_documents_df(spark, rows).withColumns(
        conflicting_columns | {"tags": create_map(lit(1), lit(2))}
    )

    assert_same_rows(
        find_near_duplicate_groups(docs).drop("fingerprint"),
        [(n, 5) for n in (5, None, *range(10, 70))]
        + [(1, 1), (2, 1), (None, None)]
        + [(3, 3)] * 4,
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "_row"),
        [(n, "mine") for n in (1, 3, 3, 5, None)],
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_deduplication_is_deterministic_when_only_array_column_differs(spark):
    def deduplicate(tags):
        rows = [(1, generate_prose(1), [tag]) for tag in tags]
        return drop_near_duplicates(
            create_df(spark, "doc_id long, text string, tags array<int>", rows)
        )

    assert_same_rows(deduplicate(range(9)), deduplicate(reversed(range(9))))
