"""Test Orchard's search against brute force, and k-means against an exact reference."""

import hashlib
import math
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tests.builders import create_df
from tests.compare import assert_same_rows, collect_rows
from truestars.llm.centroids import ClusteringConfig, OrchardSearch, cluster_vectors
from truestars.llm.queries import embedding_clusters
from truestars.sources.tables import write_table

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_k_means(rows, config):
    """Run k-means with Python integers, returning (id, cluster, distance) rows and centroids."""
    quantized_rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or ()) == config.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    candidates = sorted(
        (sha256(f"{config.seed}:{'' if i is None else i}"), v)
        for i, v in quantized_rows
    )
    centroids = [vector for _, vector in candidates[: config.clusters]]

    def find_nearest(vector):
        distances = [sum((a - b) ** 2 for a, b in zip(vector, c)) for c in centroids]
        return distances.index(min(distances)), min(distances)

    for _ in range(config.rounds):
        assignments = [find_nearest(vector)[0] for _, vector in quantized_rows]
        for cluster_id in set(assignments):
            members = [
                vector
                for (_, vector), n in zip(quantized_rows, assignments)
                if n == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return [
        (vec_id, *find_nearest(vector)) for vec_id, vector in quantized_rows
    ], centroids


@pytest.mark.parametrize(
    ("count", "width", "spread"), [(1, 3, 9), (40, 2, 3), (200, 3, 500)]
)
def test_search_matches_brute_force_including_ties(count, width, spread):
    rng = np.random.default_rng(count)
    centroids, vectors = (
        rng.integers(-spread, spread, (n, width)) for n in (count, 3000)
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    nearest_ids, nearest_distances = OrchardSearch(centroids).nearest(vectors)
    assert (nearest_ids == distances.argmin(axis=1)).all()
    assert (nearest_distances == distances.min(axis=1)).all()


def test_search_does_not_prune_neighbour_at_exactly_twice_the_distance():
    for centroids in ([[0], [10]], [[10], [0]]):
        assert OrchardSearch(np.array(centroids)).nearest(np.array([[5]]))[0] == [0]


def test_search_prunes_most_centroids_for_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (256, 4))
    search = OrchardSearch(centroids)
    search.nearest(centroids.repeat(10, axis=0) + rng.integers(-20, 20, (2560, 4)))
    assert search.distances_computed < 2560 * 256 / 8


def test_clustering_matches_reference_on_edge_cases_and_duplicates(spark):
    rng = np.random.default_rng(1)
    rows = list(enumerate(rng.normal(size=(200, 3)).astype(np.float32).tolist()))
    rows += [(500 + n, [-0.5, 0.25, 0.0]) for n in range(100)] + rows[:5]
    rows += [(None, [1.0, 1.0, 1.0]), (7, [0.0, 0.0, 0.0]), (900, [1e5, 0.0, -1e5])]
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [1.0] * 4,
        [None, 1.0, 1.0],
        [math.nan] * 3,
        [math.inf, 0, 0],
    ]
    rows += list(enumerate(invalid_vectors, 1000))
    conflicting_columns_df = create_df(
        spark, f"{VECTOR_SCHEMA}, vector int, cluster string", rows
    ).repartition(5)
    config = ClusteringConfig(clusters=9, dimensions=3, rounds=4, scale=16, seed=2)
    result = cluster_vectors(conflicting_columns_df, config)
    members, centroids = reference_k_means(rows, config)
    assert_same_rows(result.members, members)
    assert_same_rows(
        result.centroids.select("cluster", "centroid"), list(enumerate(centroids))
    )
    assert result.inertia == sum(distance for *_, distance in members)


def test_empty_cluster_keeps_centroid_and_k_is_capped_at_vector_count(spark):
    result = cluster_vectors(
        create_df(spark, VECTOR_SCHEMA, [(1, [1.0]), (2, [1.0])]),
        ClusteringConfig(8, 1),
    )
    assert collect_rows(result.centroids) == [(0, (1024,), 2, 0), (1, (1024,), 0, 0)]


def test_saved_centroids_resume_training_and_assign_new_vectors(spark, output):
    rows = list(
        enumerate(np.random.default_rng(2).random((300, 2), np.float32).tolist())
    )
    vectors_df = create_df(spark, VECTOR_SCHEMA, rows)
    config = ClusteringConfig(7, 2, rounds=2)
    saved_centroids_df = write_table(
        cluster_vectors(vectors_df, config).centroids.repartition(3), output
    )
    members, _ = reference_k_means(rows, replace(config, rounds=4))
    assert_same_rows(
        cluster_vectors(vectors_df, config, saved_centroids_df).members, members
    )

    members, centroids = reference_k_means(rows, config)
    for count in (3, 0):
        new_vectors_df = create_df(spark, VECTOR_SCHEMA, [*rows[:count], (999, None)])
        result = cluster_vectors(
            new_vectors_df, replace(config, rounds=0), saved_centroids_df
        )
        assert_same_rows(result.members, members[:count])
        assert_same_rows(
            result.centroids.select("cluster", "centroid"), [*enumerate(centroids)]
        )


@pytest.mark.parametrize(
    "centroids",
    [
        [],
        [(1, [0])],
        [(0, [0]), (0, [1])],
        [(0, [0]), (1, [1]), (2, [2])],
        [(0, [0, 0])],
        [(0, [None])],
        [(0, None)],
        [(0, [2**40])],
    ],
)
def test_rejects_invalid_initial_centroids(spark, centroids):
    initial_centroids_df = create_df(
        spark, "cluster int, centroid array<long>", centroids
    )
    with pytest.raises(ValueError):
        cluster_vectors(
            create_df(spark, VECTOR_SCHEMA, []),
            ClusteringConfig(2, 1),
            initial_centroids_df,
        )


def test_empty_input_returns_no_clusters(spark):
    result = cluster_vectors(
        create_df(spark, VECTOR_SCHEMA, []), ClusteringConfig(8, 4)
    )
    assert (
        result.members.isEmpty() and result.centroids.isEmpty() and result.inertia == 0
    )


def test_rejects_vectors_that_would_overflow(spark):
    with pytest.raises(PythonException, match="smaller scale"):
        cluster_vectors(
            create_df(spark, VECTOR_SCHEMA, [(1, [1e30])]),
            ClusteringConfig(1, 1, rounds=0),
        )


def test_clustering_matches_reference_on_sample_embeddings(spark, sample_tables):
    embeddings = pq.read_table(f"{sample_tables}/embeddings.parquet").to_pydict()
    members, centroids = reference_k_means(
        zip(embeddings["vec_id"], embeddings["embedding"]),
        ClusteringConfig(8, 64, rounds=10, seed=3),
    )
    inertias = [sum(d for _, cluster, d in members if cluster == n) for n in range(8)]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    assert_same_rows(
        embedding_clusters(spark, sample_tables),
        [(i, n, d, inertias[n], sum(inertias), digests[n]) for i, n, d in members],
    )
