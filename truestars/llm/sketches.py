"""Document fingerprints as bottom-k sketches (Broder, 1997).

A sketch is the sorted array of the k smallest distinct hashes of a text's word shingles. It is a
uniform sample of the shingles that is consistent across documents, so sketches can be merged and
compared without the original texts. Estimates are exact as long as all shingles fit in the sketch.
Sketches that are merged or compared must use the same k and shingle length.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    collect_list,
    conv,
    explode_outer,
    get,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from truestars.llm.batches import as_lists, offsets, make_text_udf, unique_column_name
from truestars.llm.words import shingle_hashes
from truestars.operators.ordered import top_n_per_group

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

# Hashes are truncated to 63 bits so they sort correctly as Spark's signed integers.
_HASH_RANGE = 2.0**63


def build_sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Build the sketch of the full text, normalizing ASCII case and whitespace.

    A text shorter than `shingle_words` is one shingle. A null or blank text has an empty sketch.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        hashes, counts = shingle_hashes(texts, shingle_words)
        hashes_by_text = np.split(
            (hashes >> np.uint64(1)).view(np.int64), offsets(counts)[1:-1]
        )
        sketches = [
            _smallest_distinct(text_hashes, k) for text_hashes in hashes_by_text
        ]
        return as_lists(
            np.concatenate(sketches), np.array([len(sketch) for sketch in sketches])
        )

    return make_text_udf(compute_sketches, "array<bigint>")(text)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches(
    df: DataFrame, keys: Sequence[str], column: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches into one row per key, e.g. across a book's chapters or a site's pages.

    Chunks that overlap by one word less than a shingle merge into the sketch of the full text.
    Null keys form a group, and null sketches are treated as empty. For k below 1000, each task
    emits about k hashes per key, regardless of how many rows the key has.
    """
    hash_col = unique_column_name(df, "hash")
    rank_col = unique_column_name(df, "rank")
    hashes = df.select(*keys, explode_outer(column).alias(hash_col)).distinct()
    bottom_k = top_n_per_group(hashes, keys, [asc_nulls_last(hash_col)], k, rank_col)
    return bottom_k.groupBy(*keys).agg(sort_array(collect_list(hash_col)).alias(column))


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the number of distinct shingles."""
    estimate = (k - 1) * _HASH_RANGE / (get(sketch, k - 1).cast("double") + 1)
    return coalesce(estimate, size(sketch).cast("double"))


def estimate_jaccard_similarity(
    left: Column, right: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two shingle sets; 1 if both are empty."""
    sample = merge(left, right, k)
    intersection = array_intersect(array_intersect(left, right), sample)
    return coalesce(try_divide(size(intersection), size(sample)), lit(1.0))


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of `query` shingles contained in `reference`; 1 if `query` is empty.

    Only hashes in the range covered by both sketches are comparable. Returns null if there are
    none, which can happen when `query` is much smaller than `reference`.
    """
    max_hash = coalesce(get(reference, k - 1), lit(2**63 - 1))
    n_comparable = size(F.filter(query, lambda value: value <= max_hash))
    containment = try_divide(size(array_intersect(query, reference)), n_comparable)
    return when(size(query) == 0, 1.0).otherwise(containment)


def to_hex(sketch: Column) -> Column:
    """Serialize a sketch as 16 lowercase hexadecimal digits per hash."""
    return lower(array_join(transform(sketch, lambda x: lpad(F.hex(x), 16, "0")), ""))


def from_hex(text: Column) -> Column:
    """Parse a sketch serialized by `to_hex`."""
    hex_hashes = regexp_extract_all(text, lit(".{16}"), 0)
    return transform(hex_hashes, lambda x: conv(x, 16, 10).cast("long"))


def _smallest_distinct(hashes: np.ndarray, k: int) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    is_first = np.ones(len(sorted_hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return sorted_hashes[is_first][:k]
