"""Vectorized word splitting and shingle hashing. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, zeroifnull
from xxhash import xxh64_intdigest

from truestars.llm.batches import as_lists, offsets, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Matches the seed of Spark's `xxhash64`, so these hashes can be reproduced in SQL.
HASH_SEED = 42


class IndexedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts, so each distinct word is processed once."""

    distinct: pa.Array
    ids: np.ndarray
    per_text: np.ndarray


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    return word_lists.flatten().cast(pa.string()), counts


def index_words(texts: pa.Array) -> IndexedWords:
    """Split texts into words and dictionary-encode them."""
    words, word_counts = split_words(texts)
    encoded = words.dictionary_encode()
    return IndexedWords(encoded.dictionary, encoded.indices.to_numpy(), word_counts)


def join_words(words: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the space-joined words as UTF-8, with start offsets for each and one past the last."""
    joined = pc.binary_join(as_lists(words, np.array([len(words)])), " ")
    starts = offsets(pc.binary_length(words).to_numpy() + 1)
    return joined.cast(pa.binary())[0].as_py(), starts


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the unsigned XXH64 hash of each span of `data`."""
    spans = zip(memoryview(starts), memoryview(ends))
    hashes = (xxh64_intdigest(data[start:end], HASH_SEED) for start, end in spans)
    return np.fromiter(hashes, np.uint64, len(starts))


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word shingle, including duplicates, and the shingle count per text.

    ASCII letters are lowercased and words are joined by a single space. A text shorter than
    `shingle_words` produces one shingle, and a text with no words produces none.
    """
    words, word_counts = split_words(pc.ascii_lower(texts))
    data, starts = join_words(words)
    lengths = np.minimum(word_counts, shingle_words)
    counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
    first = concat_ranges(offsets(word_counts)[:-1], counts)
    return (
        span_hashes(
            data, starts[first], starts[first + np.repeat(lengths, counts)] - 1
        ),
        counts,
    )


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with the next value. Only the high bits are well mixed."""
    golden_ratio = np.uint64(0x9E3779B97F4A7C15)
    return ((hashes ^ (hashes >> np.uint64(29))) + values) * golden_ratio
