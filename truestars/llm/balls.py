"""Find dense clusters of near-duplicate vectors that can be matched without pairwise comparison.

By the triangle inequality, two vectors within half the threshold angle of the same centre are
within the full angle of each other. All pairs in such a ball therefore match, whatever its size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from truestars.llm.batches import as_matrix

# Well above the rounding error of cosine similarity, so no pair in a ball is below the threshold.
_SAFETY_MARGIN = 1e-9


@dataclass(frozen=True)
class Balls:
    """Unit-length centres keyed by dimension, and the minimum cosine similarity for membership."""

    centres: dict[int, np.ndarray]
    member_cosine: float

    @classmethod
    def around_crowds(
        cls, vectors: pa.Array, threshold: float, min_cluster_size: float
    ) -> "Balls":
        """Build a ball at the centroid of each large enough cluster in a small vector sample."""
        centres = {}
        lengths = pc.list_value_length(vectors)
        for dimensions in lengths.unique().to_pylist():
            unit_vectors = normalize_vectors(
                vectors.filter(pc.equal(lengths, dimensions))
            )
            adjacency = unit_vectors @ unit_vectors.T >= threshold
            cluster_sums = []
            neighbour_counts = adjacency.sum(axis=1)
            while neighbour_counts.max() >= min_cluster_size:
                cluster = np.flatnonzero(adjacency[neighbour_counts.argmax()])
                cluster_sums.append(unit_vectors[cluster].sum(axis=0))
                neighbour_counts -= adjacency[:, cluster].sum(axis=1)
                adjacency[:, cluster] = False
            if cluster_sums:
                centres[dimensions] = cluster_sums / np.linalg.norm(
                    cluster_sums, axis=1, keepdims=True
                )
        return cls(centres, math.cos(math.acos(threshold) / 2) + _SAFETY_MARGIN)

    def membership(self, vectors: pa.Array) -> pa.Array:
        """Return the index of the first same-dimension ball containing each vector, or null."""
        lengths = pc.list_value_length(vectors).to_numpy()
        ball_ids = np.full(len(vectors), -1, np.int32)
        for dimensions in self.centres.keys() & set(lengths.tolist()):
            dimension_mask = lengths == dimensions
            unit_vectors = normalize_vectors(vectors.filter(pa.array(dimension_mask)))
            is_member = unit_vectors @ self.centres[dimensions].T >= self.member_cosine
            ball_ids[dimension_mask] = np.where(
                is_member.any(axis=1), is_member.argmax(axis=1), -1
            )
        return pa.array(ball_ids, mask=ball_ids < 0)


def normalize_vectors(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return L2-normalized float64 rows. Vectors must be finite, non-zero and of one dimension."""
    vectors = as_matrix(list_array).astype(np.float64)
    # Rescale first: squaring very large or very small components would overflow or underflow.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
