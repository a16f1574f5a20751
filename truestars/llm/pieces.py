"""SentencePiece encoding and decoding as column functions.

An Aho-Corasick automaton finds the pieces ending at each position, and a single Viterbi pass tracks
the best path to that position. For a unigram model, this gives the most likely segmentation.

BPE scores are merge ranks, so maximising their sum does not reproduce the training-time encoding.
For BPE, two pieces may be adjacent only if applying the merges preserves the boundary between
them. Exactly one path satisfies this constraint, and it is the model's canonical encoding.
"""

import heapq
import math
import re
from array import array
from collections.abc import Callable, Iterable
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from truestars.llm.batches import (
    SLICE_BYTES,
    as_lists,
    as_struct,
    slice_by_size,
    make_text_udf,
)
from truestars.llm.vocabulary import Vocabulary

_UNKNOWN_PENALTY = 10.0
_MAX_CACHE_BYTES = 80_000_000
_CACHE_ENTRY_BYTES = 130


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as piece IDs. Null or empty text yields an empty array.

    Control strings such as `<s>` are treated as plain text, and Unicode normalisation is left to
    the caller. With byte fallback, `decode` restores the input exactly. To guarantee this, a
    literal U+2581 is encoded as bytes rather than interpreted as a space.
    """
    return make_text_udf(_TextEncoder(vocabulary).encode, "array<int>")(text)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode piece IDs to text. A null or empty array yields an empty string.

    Control pieces are omitted. The unknown piece, null IDs, out-of-range IDs and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    return arrow_udf(_make_decoder(vocabulary), "string")(ids)


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of the encoded `ids` and decoded `text`, using a single Python worker."""
    encoder = _TextEncoder(vocabulary)
    decoder = _make_decoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        return as_struct(ids=ids, text=decoder(ids))

    return make_text_udf(encode_and_decode, "ids array<int>, text string")(text)


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    piece_bytes = [piece.encode() for piece in vocabulary.pieces]
    piece_bytes[vocabulary.unknown_id] = "�".encode()
    for byte, piece_id in enumerate(vocabulary.byte_ids):
        piece_bytes[piece_id] = bytes([byte])
    table = pa.array(piece_bytes, pa.binary())
    unknown_id = vocabulary.unknown_id
    prefix = b" " * vocabulary.leading_space

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        chunks = []
        for row_slice in slice_by_size(counts, SLICE_BYTES // 4):
            ids = id_lists[row_slice].flatten().fill_null(unknown_id).to_numpy()
            pieces = table.take(
                np.where((ids >= 0) & (ids < len(table)), ids, unknown_id)
            )
            joined = pc.binary_join(
                as_lists(pieces, counts[row_slice]), b""
            ).to_pylist()
            decoded = [
                data.removeprefix(prefix).decode(errors="replace") for data in joined
            ]
            chunks.append(pa.array(decoded, pa.string()))
        return pa.concat_arrays(chunks)

    return decode_batch


def build_pretokenizer_pattern(vocabulary: Vocabulary) -> re.Pattern:
    """Build a regex that matches pre-tokens, whose boundaries no piece can cross.

    A pre-token is a word with its leading spaces. A trailing period or comma is split off unless a
    piece can join it to the word. If any piece spans words or lines, the whole text is one match.
    """
    if any(re.search(r"(?s)[^ ] |.\n|\n.", piece) for piece in vocabulary.pieces):
        return re.compile(r"(?s).+")
    chars_before_punct = {
        char for piece in vocabulary.pieces for char in re.findall(r".(?=[.,])", piece)
    }
    char_class = re.escape("".join(sorted(chars_before_punct | {"."})))
    return re.compile(rf" *+[^ \n.,]++(?:(?<![{char_class}])|[^ \n]*)| *[^ \n]+| +|\n")


class Segmenter:
    """Finds the best segmentation of a single pre-token."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._automaton = vocabulary.automaton()
        score_of = {piece: vocabulary.scores[i] for piece, i in vocabulary.ids.items()}
        self._alphabet = frozenset(piece for piece in score_of if len(piece) == 1)
        # Sentinel ID for the start of the text and for out-of-vocabulary characters.
        self._gap = len(vocabulary.pieces)
        self._lengths = [*map(len, vocabulary.pieces), 1]
        self._scores = [*vocabulary.scores, min(vocabulary.scores) - _UNKNOWN_PENALTY]
        self._may_follow = _BoundedCache(
            partial(_is_valid_bpe_pair, vocabulary.pieces, score_of)
        )

    def segment(self, text: str) -> list[int]:
        """Return piece IDs using Viterbi, relaxing the best score at each match's end position.

        Ties are broken by the longest last piece, then the longest preceding piece, and so on.
        """
        lengths = self._lengths
        scores = self._scores
        may_follow = self._may_follow
        is_bpe = self._vocabulary.ranked
        neg_inf = -math.inf
        best_scores = [0.0] + [neg_inf] * len(text)
        last_piece = [self._gap] * (len(text) + 1)
        for position, piece in self._matches(text):
            end = position + 1
            if is_bpe and best_scores[end] > neg_inf:
                continue
            start = end - lengths[piece]
            score = best_scores[start] + scores[piece]
            if score > best_scores[end] and (
                not is_bpe or may_follow[last_piece[start], piece]
            ):
                best_scores[end], last_piece[end] = score, piece

        ids, end = [], len(text)
        while end:
            piece = last_piece[end]
            end -= lengths[piece]
            if piece == self._gap:
                ids.extend(reversed(self._vocabulary.spell(text[end])))
            else:
                ids.append(piece)
        return ids[::-1]

    def _matches(self, text: str) -> Iterable[tuple[int, int]]:
        if self._alphabet.issuperset(text):
            return self._automaton.iter(text)
        oov_matches = (
            (i, self._gap) for i, char in enumerate(text) if char not in self._alphabet
        )
        return heapq.merge(
            self._automaton.iter(text), oov_matches, key=lambda match: match[0]
        )


def _is_valid_bpe_pair(
    pieces: tuple[str, ...], score_of: dict[str, float], pair: tuple[int, int]
) -> bool:
    """Return whether BPE-encoding the concatenation of two pieces reproduces those pieces."""
    expected = [pieces[piece] for piece in pair if piece < len(pieces)]
    symbols = list("".join(expected))
    while len(symbols) > 1:
        merge_scores = [
            score_of.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
        ]
        if (best_score := max(merge_scores)) == -math.inf:
            break
        i = merge_scores.index(best_score)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols == expected


def _packed_ids(segmenter: Segmenter, word: str) -> bytes:
    return array("i", segmenter.segment(word)).tobytes()


class _BoundedCache(dict):
    """Memoization cache that clears itself when it exceeds the size limit.

    The function must not reference the cache's owner, or the cache would outlive its task.
    """

    def __init__(self, function: Callable):
        self._function = function
        self._bytes = 0

    def __missing__(self, key: str | tuple):
        if self._bytes > _MAX_CACHE_BYTES:
            self.clear()
            self._bytes = 0
        self._bytes += _CACHE_ENTRY_BYTES + 3 * len(key)
        result = self[key] = self._function(key)
        return result


class _TextEncoder:
    """Pre-tokenizes text and caches results so that a task segments each distinct word once."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._stretch = build_pretokenizer_pattern(vocabulary)

    @cached_property
    def _packed_ids(self) -> _BoundedCache:
        return _BoundedCache(partial(_packed_ids, Segmenter(self._vocabulary)))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the piece IDs for each text."""
        get_packed_ids = self._packed_ids.__getitem__
        prefix = " " * self._vocabulary.leading_space
        encoded = [
            (
                b"".join(map(get_packed_ids, self._stretch.findall(prefix + text)))
                if text
                else b""
            )
            for text in texts.to_pylist()
        ]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return as_lists(ids, np.array([len(data) // ids.itemsize for data in encoded]))
