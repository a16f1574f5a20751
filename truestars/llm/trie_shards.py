"""Build the prefix trie for one shard of conversations from padded matrices of turn ids.

Each conversation is a matrix row: the root followed by its turns. With rows in lexicographic order,
a new node starts at every cell whose prefix differs from the previous row's. In column-major order
each node is then a contiguous run of cells, so a single `reduceat` aggregates all depths.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from truestars.llm.batches import as_lists, offsets, parent_indices

DIGEST_BYTES = 16

PART_SCHEMA = (
    "node long, parent long, prefix binary, depth long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, n_tokens long, "
    "ending array<long>, segment long"
)

# Each matrix is a band of columns. Bands double in width and include only rows long enough to reach
# them, which avoids padding every conversation to the length of the longest.
_FIRST_WIDTH, _MAX_WIDTH = 8, 256


def build_shard_nodes(conversations: pa.Table) -> pa.Table:
    """Build a shard's trie nodes in `PART_SCHEMA`, independently of the other shards.

    Each input row has a `conv_id`, a `segment`, its concatenated turn digests as `path`, and their
    `tokens`. Its `later_leaves` and `later_saved` are added to every node on its path. Only nodes
    on the lexicographically first and last paths can span shards, so they get a `prefix` digest.
    """
    conversations = conversations.sort_by("conv_id")
    conv_ids = conversations["conv_id"].to_numpy()
    paths = conversations["path"].to_pylist()
    lengths = pc.list_value_length(conversations["tokens"]).to_numpy() + 1
    bounds = offsets(lengths)
    row = parent_indices(lengths)
    depth = np.arange(bounds[-1]) - bounds[row]
    is_last = depth == lengths[row] - 1

    turn_ids, tokens = np.zeros((2, bounds[-1]), np.int64)
    digests = np.frombuffer(b"".join(paths), f"V{DIGEST_BYTES}")
    turn_ids[depth > 0] = np.unique(digests, return_inverse=True)[1]
    tokens[depth > 0] = pc.list_flatten(conversations["tokens"]).to_numpy()

    order, is_start = map(np.concatenate, zip(*_sorted_bands(turn_ids, bounds)))
    starts = np.flatnonzero(is_start)
    is_new = np.empty_like(is_start)
    node = np.empty_like(order)
    is_new[order], node[order] = is_start, np.cumsum(is_start) - 1
    first_cell = order[starts]

    def reduce_by_node(
        cell_values: np.ndarray, reducer: np.ufunc = np.add
    ) -> np.ndarray:
        return reducer.reduceat(cell_values[order].astype(np.int64), starts)

    segment, later_leaves, later_saved = (
        conversations[name].to_numpy()[row]
        for name in ("segment", "later_leaves", "later_saved")
    )
    min_conv_ids = reduce_by_node(conv_ids[row], np.minimum)
    n_children = reduce_by_node(np.roll(is_new, -1) & ~is_last)
    is_new_leaf = (is_new & (n_children[node] == 0))[is_last]
    # Cells after a node's first are duplicate turns. Sum their tokens from each cell to row end.
    cum_duplicate_tokens = offsets(tokens * ~is_new)
    saved_tokens = cum_duplicate_tokens[bounds[1:]][row] - cum_duplicate_tokens[:-1]

    prefixes = np.full(len(first_cell), None)
    for index in (paths.index(min(paths)), paths.index(max(paths))):
        prefixes[node[bounds[index] : bounds[index + 1]]] = list(
            _prefix_digests(paths[index])
        )
    parent = node[first_cell - 1]
    is_root = depth[first_cell] == 0
    return pa.table(
        {
            "node": np.arange(len(first_cell)),
            "parent": pa.array(parent, mask=is_root),
            "prefix": pa.array(prefixes, pa.binary()),
            "depth": depth[first_cell],
            "conv_id": min_conv_ids,
            "parent_conv_id": pa.array(min_conv_ids[parent], mask=is_root),
            "n_convs": np.diff(starts, append=len(order)),
            "n_children": n_children,
            "n_leaves": reduce_by_node(is_new_leaf[row] + later_leaves),
            "saved_tokens": reduce_by_node(saved_tokens + later_saved),
            "n_tokens": tokens[first_cell],
            "ending": as_lists(
                conv_ids[row[order[is_last[order]]]], reduce_by_node(is_last)
            ),
            "segment": np.where(is_root, 0, segment[first_cell]),
        }
    )


def _sorted_bands(
    turn_ids: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each band's sorted cell indices in column-major order and a mask of node starts.

    A band's first column holds each row's last node from the previous band. The sort is stable, so
    identical conversations stay ordered by id.
    """
    rows = np.arange(len(bounds) - 1)
    prev_nodes, depth = np.zeros_like(rows), 0
    while len(rows):
        width = min(max(depth, _FIRST_WIDTH), _MAX_WIDTH)
        cells = bounds[rows, None] + np.arange(depth, depth + width)
        is_valid = cells < bounds[rows + 1, None]
        padded = np.where(is_valid, turn_ids.take(cells, mode="clip"), -1)
        matrix = np.column_stack([prev_nodes, padded])
        order = np.lexsort(matrix.T[::-1])
        rows, cells, is_valid, matrix = (
            array[order] for array in (rows, cells, is_valid, matrix)
        )

        changed = np.ones(matrix.shape, bool)
        changed[1:] = matrix[1:] != matrix[:-1]
        is_start = np.logical_or.accumulate(changed, axis=1)[:, 1:]
        yield cells.T[is_valid.T], is_start.T[is_valid.T]

        depth += width
        has_more_turns = bounds[rows] + depth < bounds[rows + 1]
        rows, prev_nodes = (
            rows[has_more_turns],
            np.cumsum(is_start[:, -1])[has_more_turns],
        )


def _prefix_digests(path: bytes) -> Iterator[bytes]:
    """Yield digests of the first 0, 1, 2, ... turns, which identify nodes across shards."""
    hasher = hashlib.blake2b(digest_size=DIGEST_BYTES)
    yield hasher.digest()
    for start in range(0, len(path), DIGEST_BYTES):
        hasher.update(path[start : start + DIGEST_BYTES])
        yield hasher.digest()
