"""Exact Hamming-distance search using the generalised pigeonhole principle (Qin et al., 2018).

Split 64 bits into m partitions and assign each a threshold of at least -1, with the thresholds
summing to `max_distance - m + 1`. Any two codes within `max_distance` are then within the threshold
of at least one partition. Thresholds are chosen per code to avoid partitions where it has many
candidates. A partition with threshold -1 is not probed.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from truestars.llm.batches import (
    slice_by_size,
    offsets,
    concat_ranges,
    sum_over_batches,
)
from truestars.llm.groups import UnionFind
from truestars.llm.tiles import compare_in_tiles
from truestars.operators.skew import get_shuffle_partitions

BITS = 64
BLOCK_ROWS = 1 << 18

# Looking up one key costs about as much as verifying this many candidates.
_PROBE_COST = 2.0
_HISTOGRAM_BITS = 13
_PAIR_BATCH_SIZE = 1 << 20


def find_hamming_links(
    codes: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges (`node`, `root`) connecting all distinct codes in `node` within `max_distance`.

    `codes` is scanned several times, so it should be materialised. Each task returns a spanning
    forest of its verified pairs, so a large cluster of near-duplicates produces few edges.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be between 0 and {BITS - 1}")
    codes = codes.select("node")
    search = fit_search(codes, max_distance, block_rows)
    # Each code fans out to many rows, so the input's partition count would be too low.
    cell_rows = codes.repartition(get_shuffle_partitions(codes), "node").mapInArrow(
        search.visits, "cell long, node long, radius byte, at_home boolean"
    )
    return compare_in_tiles(
        cell_rows, ["cell"], search.link_tile, "node long, root long", block_rows
    )


def fit_search(
    codes: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> "Search":
    """Fit the bit partitions and candidate estimates from statistics over all codes."""
    total = max(codes.count(), 1)
    cooccurrence = sum_over_batches(
        codes, _count_bit_cooccurrences, BITS * BITS
    ).reshape(BITS, BITS)
    partitions = group_correlated_bits(
        cooccurrence / total, partition_count(total, max_distance)
    )
    bit_groups = [group for bits in partitions for group in _split_histogram_bits(bits)]
    bounds = offsets(np.array([1 << len(group) for group in bit_groups]))

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        values = [
            extract_bits(_get_codes(batch), group) + offset
            for group, offset in zip(bit_groups, bounds)
        ]
        return np.bincount(np.concatenate(values), minlength=bounds[-1])

    histograms = np.split(
        sum_over_batches(codes, compute_histograms, bounds[-1]) / total, bounds[1:-1]
    )
    distance_tables = {
        tuple(group): _distance_distribution(histogram, max_distance)
        for group, histogram in zip(bit_groups, histograms)
    }
    # Cells also receive probe rows, so their indexed codes should fill only part of a block.
    num_cells = max(16 * total / block_rows, get_shuffle_partitions(codes))
    cell_bits = min(math.ceil(math.log2(num_cells)), *map(len, partitions))
    return Search(max_distance, total, partitions, distance_tables, cell_bits)


def partition_count(total: int, max_distance: int) -> int:
    """Return the cheapest partition count for `total` random codes. All give exact results."""

    def estimate_cost(count: int) -> float:
        width = BITS // count
        costs = _hamming_ball_sizes(width, max_distance) * (
            _PROBE_COST + total / 2**width
        )
        thresholds = allocate_thresholds(np.tile(costs, (count, 1, 1)))[:, 0]
        return costs[thresholds[thresholds >= 0]].sum()

    return min(range(2, max(max_distance, 1) + 2), key=estimate_cost)


def group_correlated_bits(cooccurrence: np.ndarray, count: int) -> list[list[int]]:
    """Greedily group the most correlated bits into `count` partitions of near-equal width.

    `cooccurrence[i, j]` is the fraction of codes with both bits set. Grouping correlated bits
    confines skew to a few partitions, which the affected codes can then skip.
    """
    mean = np.diag(cooccurrence)
    std = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    correlation = np.abs(cooccurrence - np.outer(mean, mean)) / np.outer(std, std)
    unassigned, partitions = list(range(BITS)), []
    for slots in np.array_split(range(BITS), count):
        selected: list[int] = []
        while len(selected) < len(slots):
            scores = correlation[np.ix_(unassigned, selected or unassigned)].sum(axis=1)
            selected.append(unassigned.pop(int(scores.argmax())))
        partitions.append(selected)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds per partition and code by dynamic programming.

    `costs[partition, code, t]` is the cost of threshold t, from 0 to the maximum distance.
    Threshold t uses t + 1 budget units (none for -1), and the total must be maximum distance + 1.
    """
    num_partitions, num_codes, budget = costs.shape
    min_cost = np.full((num_codes, budget + 1), np.inf)
    min_cost[:, 0] = 0
    best_units = np.zeros((num_partitions, num_codes, budget + 1), np.int8)
    for partition in range(num_partitions):
        prev_cost = min_cost.copy()
        for units in range(1, budget + 1):
            candidate_cost = (
                prev_cost[:, :-units] + costs[partition, :, units - 1, None]
            )
            best_units[partition, :, units:][
                candidate_cost < min_cost[:, units:]
            ] = units
            min_cost[:, units:] = np.minimum(min_cost[:, units:], candidate_cost)
    remaining = np.full(num_codes, budget)
    thresholds = np.empty((num_partitions, num_codes), np.int8)
    for partition in reversed(range(num_partitions)):
        units = best_units[partition, np.arange(num_codes), remaining]
        thresholds[partition], remaining = units - 1, remaining - units
    return thresholds


def extract_bits(codes: np.ndarray, bits: list[int]) -> np.ndarray:
    """Pack the given bits of each code into an integer, least significant first."""
    value = np.zeros(len(codes), np.int64)
    for position, bit in enumerate(bits):
        value |= ((codes >> bit) & 1) << position
    return value


@dataclass(frozen=True)
class Search:
    """Plan for indexing codes and probing for their neighbours.

    The last `cell_bits` of a partition determine the cell in which a code is indexed. A probe is
    sent to every cell within its threshold and searches the other bits with its remaining radius.
    """

    max_distance: int
    total: int
    partitions: list[list[int]]
    nearby: dict[tuple[int, ...], np.ndarray]
    cell_bits: int

    def thresholds(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's threshold for each partition."""
        costs = [
            self.candidates(codes, bits)
            + _PROBE_COST * _hamming_ball_sizes(len(bits), self.max_distance)
            for bits in self.partitions
        ]
        return allocate_thresholds(np.stack(costs))

    def candidates(self, codes: np.ndarray, bits: list[int]) -> np.ndarray:
        """Estimate the candidate count at each threshold, assuming independent bit groups."""
        width = self.max_distance + 1
        probs = np.eye(1, width).repeat(len(codes), axis=0)
        for group in _split_histogram_bits(bits):
            group_probs = self.nearby[tuple(group)][extract_bits(codes, group)]
            convolved = np.zeros_like(probs)
            for distance in range(width):
                convolved[:, distance:] += (
                    probs[:, : width - distance] * group_probs[:, distance, None]
                )
            probs = convolved
        return self.total * probs.cumsum(axis=1)

    def visits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit a row for each cell that a code is indexed in (`at_home`) or probes (`radius` >= 0)."""
        for codes in map(_get_codes, batches):
            for partition, thresholds in enumerate(self.thresholds(codes)):
                bits = self.partitions[partition]
                index_cell = extract_bits(codes, bits[len(bits) - self.cell_bits :])
                index_cell |= partition << self.cell_bits
                for num_flips in range(max(thresholds.max(), 0) + 1):
                    should_emit = (thresholds >= num_flips) | (num_flips == 0)
                    flip_masks = _bit_flip_masks(self.cell_bits, num_flips)
                    columns = {
                        "cell": (index_cell[should_emit, None] ^ flip_masks).ravel(),
                        "node": codes[should_emit].repeat(len(flip_masks)),
                        "radius": (thresholds[should_emit] - num_flips).repeat(
                            len(flip_masks)
                        ),
                        "at_home": np.full(
                            should_emit.sum() * len(flip_masks), num_flips == 0
                        ),
                    }
                    yield pa.record_batch(columns)

    def link_tile(self, left: pa.Table, right: pa.Table | None) -> pa.Table:
        """Return a spanning forest of the verified pairs in one tile."""
        tile = left if right is None else pa.concat_tables([left, right])
        codes = _get_codes(tile)
        radius = tile["radius"].to_numpy()
        is_indexed = tile["at_home"].to_numpy()
        bits = self.partitions[tile["cell"][0].as_py() >> self.cell_bits]
        key_bits = bits[: len(bits) - self.cell_bits]
        keys = extract_bits(codes, key_bits)
        # With two blocks, an extra key bit restricts each probe to the opposite block.
        side_bit = 0 if right is None else 1 << len(key_bits)
        keys[len(left) :] |= side_bit
        index = np.flatnonzero(is_indexed)[np.argsort(keys[is_indexed])]

        forest = UnionFind(codes)
        for num_flips in range(radius.max() + 1):
            probes = np.flatnonzero(radius >= num_flips)
            for a, b in _matches(
                keys,
                probes,
                index,
                _bit_flip_masks(len(key_bits), num_flips) | side_bit,
            ):
                distance = np.bitwise_count((codes[a] ^ codes[b]).view(np.uint64))
                is_match = (distance <= self.max_distance) & (codes[a] < codes[b])
                forest.link(a[is_match], b[is_match])
        is_non_root = forest.roots != forest.nodes
        return pa.table(
            {"node": forest.nodes[is_non_root], "root": forest.roots[is_non_root]}
        )


def _matches(
    keys: np.ndarray, probes: np.ndarray, index: np.ndarray, flip_masks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe, indexed row) pairs whose keys differ by one of `flip_masks`."""
    sorted_keys = keys[index]
    for probe_slice in slice_by_size(
        np.full(len(probes), len(flip_masks)), _PAIR_BATCH_SIZE
    ):
        lookup_keys = (keys[probes[probe_slice], None] ^ flip_masks).ravel()
        probe_rows = probes[probe_slice].repeat(len(flip_masks))
        starts = np.searchsorted(sorted_keys, lookup_keys, "left")
        counts = np.searchsorted(sorted_keys, lookup_keys, "right") - starts
        for chunk in slice_by_size(counts, _PAIR_BATCH_SIZE):
            yield probe_rows[chunk].repeat(counts[chunk]), index[
                concat_ranges(starts[chunk], counts[chunk])
            ]


def _get_codes(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["node"].to_numpy()


def _bit_flip_masks(width: int, num_flips: int) -> np.ndarray:
    combinations = itertools.combinations(range(width), num_flips)
    return np.array([sum(1 << bit for bit in bits) for bits in combinations], np.int64)


def _hamming_ball_sizes(width: int, max_distance: int) -> np.ndarray:
    return np.cumsum(
        [float(math.comb(width, distance)) for distance in range(max_distance + 1)]
    )


def _split_histogram_bits(bits: list[int]) -> list[list[int]]:
    bit_groups = np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))
    return [group.tolist() for group in bit_groups]


def _count_bit_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
    bits = ((_get_codes(batch)[:, None] >> np.arange(BITS)) & 1).astype(float)
    return (bits.T @ bits).ravel()


def _distance_distribution(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the fraction of codes at each exact distance from each value of a bit group."""
    values = np.arange(len(histogram))
    table = np.outer(histogram, np.eye(1, max_distance + 1))
    for bit in range(len(histogram).bit_length() - 1):
        table[:, 1:] += table[values ^ (1 << bit), :-1]
    return table.astype(np.float32)
