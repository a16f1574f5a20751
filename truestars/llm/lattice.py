"""Batched subword segmentation lattices and the forward-backward algorithm."""

import itertools
import math
from collections.abc import Callable
from dataclasses import replace
from functools import cached_property
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from truestars.llm.batches import offsets, parent_indices
from truestars.llm.vocabulary import Vocabulary
from truestars.llm.words import join_words

WINDOW_CHARS = 1 << 16


class Edges(NamedTuple):
    """Lattice edges between text positions, with the edge and piece ID of each piece occurrence.

    An edge represents a single piece or the byte-fallback pieces of one character.
    """

    starts: np.ndarray
    ends: np.ndarray
    use_edges: np.ndarray
    use_pieces: np.ndarray

    def weights(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log probability of each edge."""
        return np.bincount(self.use_edges, log_probs[self.use_pieces])

    def per_piece(self, uses: np.ndarray, pieces: int) -> np.ndarray:
        """Aggregate the per-edge counts in `uses` into per-piece counts."""
        return np.bincount(self.use_pieces, uses[self.use_edges], pieces)


class LatticeBuilder:
    """Builds lattices by matching pieces in words. The automaton is built lazily, once per task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._lengths = np.array([len(piece) for piece in vocabulary.pieces])

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        subword_pieces = tuple(
            "" if " " in piece[1:] else piece for piece in self._vocabulary.pieces
        )
        return replace(self._vocabulary, pieces=subword_pieces).automaton()

    def build(self, words: pa.Array) -> "Lattice | WindowedLattice":
        """Build the lattice for `words`, prefixing each word with a space."""
        text = " " + join_words(words)[0].decode()
        if len(words) == 1 and len(text) > WINDOW_CHARS:
            return WindowedLattice(text, self._edges, int(self._lengths.max()))
        return Lattice(pc.utf8_length(words).to_numpy() + 1, self._edges(text))

    def _edges(self, text: str) -> Edges:
        matches = np.fromiter(
            itertools.chain.from_iterable(self._automaton.iter(text)), np.int64
        )
        ends, pieces = matches[0::2] + 1, matches[1::2]
        starts = ends - self._lengths[pieces]

        has_piece = np.zeros(len(text), bool)
        has_piece[starts[ends - starts == 1]] = True
        oov_positions = np.flatnonzero(~has_piece)
        fallback_ids = [self._vocabulary.spell(text[i]) for i in oov_positions]
        fallback_edges = len(pieces) + parent_indices(
            np.array([len(ids) for ids in fallback_ids], int)
        )
        fallback_pieces = np.fromiter(
            itertools.chain.from_iterable(fallback_ids), np.int64
        )
        return Edges(
            starts=np.concatenate([starts, oov_positions]),
            ends=np.concatenate([ends, oov_positions + 1]),
            use_edges=np.concatenate([np.arange(len(pieces)), fallback_edges]),
            use_pieces=np.concatenate([pieces, fallback_pieces]),
        )


class Lattice:
    """A segmentation lattice over concatenated words of the given `lengths`.

    Weights and path sums use natural logarithms to avoid underflow on long words.
    """

    def __init__(self, lengths: np.ndarray, edges: Edges):
        self._edges = edges
        self._word = parent_indices(lengths)[edges.starts]
        # Add one node per word so that adjacent words do not share a boundary node.
        self._first = offsets(lengths + 1)[:-1]
        self._last = self._first + lengths
        self._sources, self._targets = (
            edges.starts + self._word,
            edges.ends + self._word,
        )
        depths = self._targets - self._first[self._word]
        self._forward = _LatticeSweep(self._sources, self._targets, depths)

    def log_marginals(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalised over all segmentations."""
        return self._forward.run(self._edges.weights(log_probs))[self._last]

    def expected_uses(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighted by `word_counts`."""
        weights = self._edges.weights(log_probs)
        backward = _LatticeSweep(
            self._targets, self._sources, self._last[self._word] - self._sources
        )
        alpha = self._forward.run(weights)
        beta = backward.run(weights)
        log_joint = alpha[self._sources] + weights + beta[self._targets]
        edge_counts = (
            np.exp(log_joint - alpha[self._last][self._word]) * word_counts[self._word]
        )
        return self._edges.per_piece(edge_counts, len(log_probs))


class WindowedLattice:
    """A `Lattice` equivalent for one very long word that materialises edges one window at a time.

    Each edge belongs to the window it ends in and starts at most `reach` positions before that
    window, so only the forward or backward scores in this overlap are passed between windows.
    """

    def __init__(self, text: str, find_edges: Callable[[str], Edges], reach: int):
        self._text = text
        self._find_edges = find_edges
        self._reach = reach
        self._begins = range(0, len(text), WINDOW_CHARS)

    def log_marginals(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the word's log marginal probability as a single-element array."""
        return self._handed_on(log_probs)[-1][-1:]

    def expected_uses(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighted by the word's count."""
        *initial_alphas, final_alpha = self._handed_on(log_probs)
        piece_counts = np.zeros(len(log_probs))
        initial_beta = np.zeros(1)
        for start, initial_alpha in reversed(list(zip(self._begins, initial_alphas))):
            edges, weights = self._window(start, log_probs)
            last = edges.ends.max()
            alpha = _forward_log_probs(edges.starts, edges.ends, weights, initial_alpha)
            beta = _forward_log_probs(
                last - edges.ends, last - edges.starts, weights, initial_beta
            )[::-1]
            log_joint = alpha[edges.starts] + weights + beta[edges.ends]
            piece_counts += edges.per_piece(
                np.exp(log_joint - final_alpha[-1]), len(log_probs)
            )
            initial_beta = beta[: len(initial_alpha)][::-1]
        return piece_counts * word_counts[0]

    def _handed_on(self, log_probs: np.ndarray) -> list[np.ndarray]:
        """Return each window's initial forward scores, then the last window's final scores."""
        boundary_alphas = [np.zeros(1)]
        for start in self._begins:
            edges, weights = self._window(start, log_probs)
            alpha = _forward_log_probs(
                edges.starts, edges.ends, weights, boundary_alphas[-1]
            )
            boundary_alphas.append(alpha[-self._reach - 1 :].copy())
        return boundary_alphas

    def _window(self, start: int, log_probs: np.ndarray) -> tuple[Edges, np.ndarray]:
        overlap = min(start, self._reach)
        edges = self._find_edges(self._text[start - overlap : start + WINDOW_CHARS])
        return edges, np.where(edges.ends > overlap, edges.weights(log_probs), -np.inf)


def _forward_log_probs(
    sources: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    initial_scores: np.ndarray,
) -> np.ndarray:
    """Run the log-space forward algorithm over one sequence, starting from `initial_scores`."""
    scores = initial_scores.tolist() + [-math.inf] * (
        targets.max() + 1 - len(initial_scores)
    )
    order = np.argsort(targets, kind="stable")
    sorted_columns = (column[order].tolist() for column in (sources, targets, weights))
    for source, target, weight in zip(*sorted_columns):
        low = scores[target]
        high = scores[source] + weight
        if low > high:
            low, high = high, low
        scores[target] = (
            high if low == -math.inf else high + math.log1p(math.exp(low - high))
        )
    return np.array(scores)


class _LatticeSweep:
    """A log-space forward or backward pass, vectorised over nodes at equal depth in their words."""

    def __init__(self, sources: np.ndarray, targets: np.ndarray, depths: np.ndarray):
        by_target = np.argsort(targets, kind="stable")
        downcast_depths = depths.astype(np.min_scalar_type(depths.max()))
        self._order = by_target[np.argsort(downcast_depths[by_target], kind="stable")]
        self._sources, self._targets = sources[self._order], targets[self._order]
        self._levels = offsets(np.bincount(depths)).tolist()
        self._nodes = max(sources.max(), targets.max()) + 1

    def run(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-sum-exp of the weights of all paths reaching each node."""
        weights = weights[self._order]
        scores = np.zeros(self._nodes)
        scores[self._targets] = -np.inf
        for start, stop in itertools.pairwise(self._levels):
            incoming = scores[self._sources[start:stop]] + weights[start:stop]
            np.logaddexp.at(scores, self._targets[start:stop], incoming)
        return scores
