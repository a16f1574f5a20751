"""Byte-pair encoding (BPE) by longest-match backtracking search instead of iterative merging.

A token sequence is the BPE encoding of its text if and only if all adjacent tokens are compatible,
meaning no merge would cross their boundary. The search takes the longest token compatible with the
previous one and backtracks if there is none. Each prefix has only one valid encoding, so dead-end
positions are never revisited and the runtime is linear in the word length.
"""

from collections.abc import Iterable, Sequence

import ahocorasick

_NO_TOKEN, _GIVEN_UP = -1, -2

# The pair compatibility cache is cleared at this size. This bounds memory without changing results.
_MAX_JUDGED_PAIRS = 1 << 19


class MergeTable:
    """A BPE vocabulary whose `tokens` are the base `symbols`, then the merged tokens in rank order.

    Unreachable merges, which an earlier merge always preempts, are omitted.
    """

    def __init__(self, symbols: Sequence[str], merges: Iterable[tuple[str, str]]):
        self.tokens = list(symbols)
        self._symbol_count = len(symbols)
        self._parts = [(_NO_TOKEN, _NO_TOKEN)] * len(symbols)
        self._merged: dict[tuple[int, int], int] = {}
        ranks = {symbol: rank for rank, symbol in enumerate(symbols)}
        for left, right in merges:
            pair = ranks.get(left), ranks.get(right)
            if None not in pair and self.keeps_apart(*pair):
                ranks[left + right] = self._merged[pair] = len(self.tokens)
                self.tokens.append(left + right)
                self._parts.append(pair)

    def keeps_apart(self, left: int, right: int) -> bool:
        """Return whether encoding the two tokens' concatenated text yields the same two tokens.

        Their merges are undone in reverse order. At each step, the pair at the boundary must have
        no merge that ranks before the one just undone. On equal ranks, the left one applies first.
        """
        merge_ranks = self._merged
        parts = self._parts
        symbol_count = self._symbol_count
        rank_limit = len(parts)
        while merge_ranks.get((left, right), rank_limit) >= rank_limit:
            if left > right and left >= symbol_count:
                rank_limit, left = left, parts[left][1]
            elif right >= symbol_count:
                rank_limit, right = right + 1, parts[right][0]
            else:
                return True
        return False


class BacktrackingEncoder:
    """Encodes words made of a merge table's symbols as indices into its `tokens`."""

    def __init__(self, table: MergeTable):
        self._compatible = _PairCompatibilityCache(table)
        self._lengths = [len(token) for token in table.tokens]
        # Aho-Corasick reports end positions, so match in reverse to get start positions.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for rank, token in enumerate(table.tokens):
            self._automaton.add_word(token[::-1], rank)
        self._automaton.make_automaton()
        self._shorter = [self._longest_matches(token[:-1])[0] for token in table.tokens]

    def encode(self, word: str) -> list[int]:
        """Return the token IDs that applying the merges in rank order would produce."""
        lengths = self._lengths
        next_prefix = self._shorter
        compatible = self._compatible
        longest = self._longest_matches(word)
        vocab_size = len(lengths)
        token_ids: list[int] = []
        position = 0
        previous = _NO_TOKEN
        token = longest[0]
        while token != _NO_TOKEN:
            end = position + lengths[token]
            if longest[end] != _GIVEN_UP and (
                previous < 0 or compatible[previous * vocab_size + token]
            ):
                token_ids.append(token)
                position = end
                previous = token
                token = longest[end]
            elif (token := next_prefix[token]) == _NO_TOKEN:
                longest[position] = _GIVEN_UP
                token = token_ids.pop()
                position -= lengths[token]
                previous = token_ids[-1] if token_ids else _NO_TOKEN
        return token_ids

    def _longest_matches(self, word: str) -> list[int]:
        """Return the longest token starting at each position, then a `_NO_TOKEN` sentinel."""
        longest = [_NO_TOKEN]
        previous_end = -1
        for end, token in self._automaton.iter(word[::-1]):
            if end != previous_end:
                longest.append(token)
                previous_end = end
        longest.reverse()
        return longest


class _PairCompatibilityCache(dict):
    """Caches whether two tokens can be adjacent, keyed by their flat index in a square matrix.

    Only a small fraction of all pairs occur, so entries are computed lazily.
    """

    def __init__(self, table: MergeTable):
        self._table = table

    def __missing__(self, cell: int) -> bool:
        if len(self) >= _MAX_JUDGED_PAIRS:
            self.clear()
        is_compatible = self[cell] = self._table.keeps_apart(
            *divmod(cell, len(self._table.tokens))
        )
        return is_compatible
