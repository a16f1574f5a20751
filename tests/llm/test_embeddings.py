"""Test embedding groups against all-pairs cosine similarity, and the estimator's error bounds."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit

from tests.builders import create_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import brute_force_components
from truestars.llm.balls import Balls
from truestars.llm.embeddings import (
    CosineSearch,
    group_similar_embeddings,
    build_inner_product_estimators,
)
from truestars.llm.queries import near_duplicate_embeddings
from truestars.llm.tiles import compare_in_tiles

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, generate a random unit vector with the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def create_vectors_df(spark, vectors, labels):
    return create_df(
        spark,
        VECTOR_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )


def assert_groups_are_exact(spark, vectors, labels, search):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    components = brute_force_components(len(vectors), lambda a, b: adjacency[a, b])
    expected = [
        (n, int(adjacency[n].sum()) - 1, root, n == root)
        for n, root in enumerate(components)
    ]
    assert_same_rows(
        group_similar_embeddings(create_vectors_df(spark, vectors, labels), search),
        expected,
    )


@pytest.mark.parametrize("block_rows", [4096, 60])
def test_groups_match_all_pairs_cosine_similarity(spark, as_if_large, block_rows):
    rng = np.random.default_rng(0)
    centres = l2_normalize(rng.normal(size=(40, 20)))
    vectors = centres[rng.integers(40, size=600) * (rng.random(600) > 0.3)]
    vectors = (vectors + rng.normal(size=vectors.shape) * 0.035) * rng.uniform(
        0.1, 9, (600, 1)
    )
    vectors[500:] = vectors[0]
    labels = rng.integers(2, size=600)
    assert_groups_are_exact(spark, vectors, labels, CosineSearch(block_rows=block_rows))


def test_large_near_duplicate_groups_preserve_internal_and_external_edges(
    spark, as_if_large
):
    rng = np.random.default_rng(3)
    anchor = l2_normalize(rng.normal(size=(1, 20)))
    centres = np.vstack(
        [anchor, generate_vectors_at_cosine(anchor, 0.981, rng), -anchor]
    ).repeat([500, 200, 150], 0)
    near_duplicates = centres + rng.normal(size=centres.shape) * 0.008
    near_threshold = generate_vectors_at_cosine(anchor.repeat(40, 0), 0.9805, rng)
    vectors = np.vstack(
        [
            near_duplicates,
            near_duplicates[:30],
            near_threshold,
            rng.normal(size=(200, 20)),
        ]
    )
    arrow_vectors = pa.array(vectors.tolist())
    assert (
        Balls.around_crowds(arrow_vectors, 0.98, 50)
        .membership(arrow_vectors)
        .null_count
        < 450
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    labels[700:850] = 2
    assert_groups_are_exact(
        spark, vectors, labels, CosineSearch(block_rows=50, probe_rows=300)
    )


def test_clique_members_are_compared_only_with_non_members_in_same_cell(spark):
    def count_pairs(left, right):
        within_block_pairs = len(left) * (len(left) - 1) // 2
        return pa.table(
            {"pairs": [within_block_pairs if right is None else len(left) * len(right)]}
        )

    nodes_df = spark.range(20_005).selectExpr(
        "id AS node", "0 AS cell", "if(id < 5, null, 7) AS ball"
    )
    tiles_df = compare_in_tiles(
        nodes_df, ["cell"], count_pairs, "pairs long", 100, "ball"
    )
    assert collect_rows(tiles_df.agg(count("*"), F.sum("pairs"))) == [
        (201, 5 * 20_000 + 10)
    ]


def test_bucketing_a_label_into_cells_preserves_recall(spark):
    rng = np.random.default_rng(1)
    anchors = l2_normalize(rng.normal(size=(4500, 32)))
    vectors = np.vstack(
        [
            anchors,
            generate_vectors_at_cosine(anchors[:4000], 0.980001, rng),
            generate_vectors_at_cosine(anchors[4000:], 0.979999, rng),
        ]
    )
    assert CosineSearch().cell_plan(len(vectors))[0] > 1
    groups_df = group_similar_embeddings(
        create_vectors_df(spark, vectors, np.zeros(9000, int))
    )
    link_counts = np.array(
        collect_rows(groups_df.orderBy("vec_id").select("n_links"))
    ).reshape(2, -1)
    assert link_counts.max() == 1 and not link_counts[:, 4000:].any()
    assert link_counts[:, :4000].mean() >= 0.995


def test_query_has_high_recall_and_full_recall_finds_all_pairs(spark, tmp_path):
    rng = np.random.default_rng(1)
    anchors = l2_normalize(rng.normal(size=(6000, 64)))
    vectors = np.vstack([anchors, generate_vectors_at_cosine(anchors, 0.980001, rng)])
    vectors_df = create_vectors_df(spark, vectors, np.zeros(len(vectors), int))
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = near_duplicate_embeddings(spark, str(tmp_path))
    recall, max_links = result_df.agg(avg("n_links"), F.max("n_links")).first()
    assert recall >= 0.997 and max_links == 1
    groups_df = group_similar_embeddings(vectors_df, CosineSearch(recall=1.0))
    counts = collect_rows(groups_df.groupBy("n_links", "kept").count())
    assert sorted(counts) == [(1, False, 6000), (1, True, 6000)]


def test_cell_plan_limits_per_vector_cost_and_is_exhaustive_at_full_recall():
    num_tables, num_bits = CosineSearch().cell_plan(10**10)
    assert num_tables < 50 and 10**10 / 2**num_bits < 1000
    assert CosineSearch(recall=1.0).cell_plan(10**10) == (1, 0)


def test_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(2)
    search = CosineSearch()
    vectors = l2_normalize(rng.normal(size=(20_000, 60)))
    signs, factors = search.encode(vectors)
    estimators = build_inner_product_estimators(signs, factors, 60)
    margins = search.margins(factors, 60)
    for cosine, is_candidate in ((0.98, True), (0.3, False)):
        estimates = (
            estimators * search.rotate(generate_vectors_at_cosine(vectors, cosine, rng))
        ).sum(axis=1)
        assert estimates.mean() == pytest.approx(cosine, abs=0.002)
        assert ((estimates + margins >= 0.98) == is_candidate).all()


def test_invalid_and_unmatched_vectors_form_singleton_groups(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    rows += [(23, [1.0, 1.0], 2), (24, [-1.0, -1.0], 1), (25, [3.0], 1)]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1e300, 1e300], 1),
        *[(31, [1e-300, 1e-300], 1)] * 2,
        (None, [2.0, 2.0], 1),
    ]
    vectors_df = create_df(spark, VECTOR_SCHEMA, rows).withColumns(
        dict.fromkeys(["node", "digest"], lit(0))
    )
    expected_group = [(vec_id, 3, 30, vec_id == 30) for vec_id in (30, 31, 31, None)]
    assert_same_rows(
        group_similar_embeddings(vectors_df), expected_singletons + expected_group
    )
    assert group_similar_embeddings(vectors_df.limit(0)).collect() == []
