"""K-means in exact integer arithmetic, using Orchard's algorithm for nearest-centroid search.

Each centroid has a neighbour list sorted by distance. The search scans the current best centroid's
list, switches lists when it finds a closer centroid, and stops at the first neighbour more than
twice as far from the best as the vector is. The triangle inequality rules out the rest.

Each iteration is a single pass with no shuffle of vectors. Cluster sums are pre-aggregated per
partition, so skewed cluster sizes do not matter, and only the centroids are collected to the
driver. Integer arithmetic makes results exactly reproducible.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    col,
    concat_ws,
    count,
    floor,
    forall,
    lit,
    pmod,
    sha2,
    transform,
)
from pyspark.sql.types import StructType

from truestars.llm.batches import as_lists, as_matrix
from truestars.sources.workspace import stage

# Below this squared norm, the squared distance between any two vectors fits in an int64.
_MAX_SQUARED_LENGTH = 2.0**60.9

# Limit on the number of (vector, centroid) entries in a search's visited matrix.
_MAX_MARKS = 1 << 24

_ASSIGNMENT_SCHEMA = "cluster int, distance long"


@dataclass(frozen=True)
class ClusteringConfig:
    """K-means parameters. Each component x is quantized to the integer `floor(scale * x)`."""

    clusters: int
    dimensions: int
    rounds: int = 10
    scale: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class ClusteringResult:
    """The result of `cluster_vectors`.

    `members` has each vector's `vec_id`, `cluster` and squared `distance` from its centroid.
    `centroids` has each `cluster`, its `centroid`, `size` and `inertia` (sum of squared distances).
    """

    members: DataFrame
    centroids: DataFrame
    inertia: int


class OrchardSearch:
    """Nearest-centroid search using Orchard's algorithm. Ties go to the lowest centroid index."""

    def __init__(self, centroids: np.ndarray):
        self._centroids = centroids
        distances = np.stack(
            [_squared_distances(centroids, centroid) for centroid in centroids]
        )
        self._neighbours = np.argsort(distances, axis=1, kind="stable").astype(np.int32)
        # Pruning bound: for centroids a distance g apart, ceil(g**2 / 4) > d iff g > 2 * sqrt(d).
        self._quarter_gaps = -(
            np.take_along_axis(distances, self._neighbours, axis=1) // -4
        )
        self._axis = int(np.ptp(centroids, axis=0).argmax())
        self._along_axis = np.argsort(centroids[:, self._axis], kind="stable")
        self.distances_computed = 0

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index and squared distance to that centroid."""
        num_chunks = 1 + len(vectors) * len(self._centroids) // _MAX_MARKS
        results = map(self._search, np.array_split(vectors, num_chunks))
        return tuple(map(np.concatenate, zip(*results)))

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized search, advancing each active vector one neighbour per iteration."""
        num_centroids = len(self._centroids)
        active = np.arange(len(vectors))
        best = self._first_guess(vectors)
        best_dist = self._distances(vectors, best)
        visited = np.zeros((len(vectors), num_centroids), bool)
        visited[active, best] = True
        cursor = np.zeros(len(vectors), np.int64)
        while len(active):
            lower_bound = self._quarter_gaps[best[active], cursor[active]]
            active = active[lower_bound <= best_dist[active]]
            neighbour = self._neighbours[best[active], cursor[active]]
            cursor[active] += 1

            unvisited = ~visited[active, neighbour]
            rows = active[unvisited]
            candidate = neighbour[unvisited]
            visited[rows, candidate] = True
            dist = self._distances(vectors[rows], candidate)
            wins_tie = (dist == best_dist[rows]) & (candidate < best[rows])
            better = (dist < best_dist[rows]) | wins_tie
            updated = rows[better]
            best[updated], best_dist[updated], cursor[updated] = (
                candidate[better],
                dist[better],
                0,
            )
            active = active[cursor[active] < num_centroids]
        return best, best_dist

    def _first_guess(self, vectors: np.ndarray) -> np.ndarray:
        """Return the nearest centroid along the axis where the centroids have the widest range."""
        coordinates = self._centroids[self._along_axis, self._axis]
        midpoints = (coordinates[1:] + coordinates[:-1]) // 2
        return self._along_axis[np.searchsorted(midpoints, vectors[:, self._axis])]

    def _distances(
        self, vectors: np.ndarray, centroid_indices: np.ndarray
    ) -> np.ndarray:
        self.distances_computed += len(vectors)
        return _squared_distances(vectors, self._centroids[centroid_indices])


def cluster_vectors(
    embeddings: DataFrame, config: ClusteringConfig, warm_start: DataFrame | None = None
) -> ClusteringResult:
    """Run k-means on a DataFrame of `vec_id` and `embedding`.

    Only vectors with exactly `dimensions` finite, non-null components are clustered. The initial
    centroids are the vectors with the smallest SHA-256 of `<seed>:<vec_id>`, treating a null id as
    empty and breaking ties by vector. With fewer vectors than `clusters`, there are fewer
    centroids. Each iteration sets every centroid to the floored mean of its vectors, and empty
    clusters keep their centroid. Rows are not deduplicated.

    To resume from an earlier result at the same scale, pass its `centroids` as `warm_start`. With
    zero `rounds`, this only assigns new vectors to the existing clusters.

    Vectors whose squared distances could overflow int64 raise an error; use a smaller scale.
    """
    vectors = stage(_quantize_embeddings(embeddings, config))
    seeds = (
        _sample_initial_centroids(vectors, config)
        if warm_start is None
        else _load_initial_centroids(warm_start, config)
    )
    centroids = np.array(seeds, np.int64).reshape(-1, config.dimensions)
    for _ in range(config.rounds if seeds else 0):
        centroids, prev_centroids = _update_centroids(vectors, centroids), centroids
        if np.array_equal(centroids, prev_centroids):
            break
    return _summarize_clusters(stage(_assign_clusters(vectors, centroids)), centroids)


def _sample_initial_centroids(
    vectors: DataFrame, config: ClusteringConfig
) -> list[list[int]]:
    id_hash = sha2(
        concat_ws("", lit(f"{config.seed}:"), col("vec_id").cast("string")), 256
    )
    return [
        row.vector for row in vectors.orderBy(id_hash, "vector").take(config.clusters)
    ]


def _load_initial_centroids(
    centroids: DataFrame, config: ClusteringConfig
) -> list[list[int]]:
    rows = (
        centroids.select("cluster", "centroid")
        .orderBy("cluster")
        .take(config.clusters + 1)
    )
    cluster_ids = [row.cluster for row in rows]
    seeds = [row.centroid or [] for row in rows]
    if not 0 < len(rows) <= config.clusters or cluster_ids != list(range(len(rows))):
        raise ValueError(
            f"a start has 1 to {config.clusters} centroids, numbered from 0"
        )
    if any(len(seed) != config.dimensions or None in seed for seed in seeds):
        raise ValueError(f"each centroid of a start has {config.dimensions} components")
    _validate_vector_norms(np.array(seeds))
    return seeds


def _validate_vector_norms(vectors: np.ndarray) -> None:
    if np.square(vectors, dtype=float).sum(axis=1).max() > _MAX_SQUARED_LENGTH:
        raise ValueError(
            "a vector is too long for exact distances; choose a smaller scale"
        )


def _quantize_embeddings(embeddings: DataFrame, config: ClusteringConfig) -> DataFrame:
    components = col("embedding").cast("array<double>")
    is_valid = (array_size(components) == config.dimensions) & forall(
        components, lambda x: F.abs(x) < float("inf")
    )
    vector = transform(components, lambda x: floor(x * config.scale))
    return embeddings.filter(is_valid).select("vec_id", vector.alias("vector"))


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    differences = left - right
    return np.einsum("ij,ij->i", differences, differences)


def _find_nearest_centroids(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (batch, vectors, nearest centroid indices, squared distances) per non-empty batch."""
    search = None
    for batch in filter(len, batches):
        vectors = as_matrix(batch["vector"])
        _validate_vector_norms(vectors)
        search = search or OrchardSearch(centroids)
        yield batch, vectors, *search.nearest(vectors)


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    dimensions = centroids.shape[1]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        sizes = np.zeros(len(centroids), np.int64)
        for _, matrix, cluster_ids, _ in _find_nearest_centroids(batches, centroids):
            np.add.at(sums, cluster_ids, matrix)
            sizes += np.bincount(cluster_ids, minlength=len(centroids))
        cells = np.flatnonzero(np.repeat(sizes, dimensions))
        yield pa.record_batch(
            {
                "cell": cells,
                "total": sums.ravel()[cells],
                "size": sizes[cells // dimensions],
            }
        )

    partial_sums = vectors.select("vector").mapInArrow(
        sum_partition, "cell long, total long, size long"
    )
    total = F.sum(col("total").cast("decimal(28,0)"))
    size = F.sum("size")
    mean = call_function("div", total - pmod(total, size), size)
    means = partial_sums.groupBy("cell").agg(mean.alias("mean")).toArrow()
    new_centroids = centroids.copy()
    new_centroids.ravel()[means["cell"].to_numpy()] = means["mean"].to_numpy()
    return new_centroids


def _assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster_ids, distances in _find_nearest_centroids(
            batches, centroids
        ):
            columns = [batch["vec_id"], cluster_ids.astype(np.int32), distances]
            yield pa.record_batch(columns, names=["vec_id", "cluster", "distance"])

    schema = StructType(
        [vectors.schema["vec_id"], *StructType.fromDDL(_ASSIGNMENT_SCHEMA)]
    )
    return vectors.mapInArrow(assign, schema)


def _summarize_clusters(
    assignments: DataFrame, centroids: np.ndarray
) -> ClusteringResult:
    num_centroids, dimensions = centroids.shape
    totals = assignments.groupBy("cluster").agg(count("*"), F.sum("distance")).collect()
    sizes, inertias = np.zeros((2, num_centroids), np.int64)
    for cluster, size, inertia in totals:
        sizes[cluster], inertias[cluster] = size, inertia
    summary = {
        "cluster": np.arange(num_centroids, dtype=np.int32),
        "centroid": as_lists(centroids.ravel(), np.full(num_centroids, dimensions)),
        "size": sizes,
        "inertia": inertias,
    }
    summary_df = assignments.sparkSession.createDataFrame(pa.table(summary))
    return ClusteringResult(assignments, summary_df, sum(inertias.tolist()))
