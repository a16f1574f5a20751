"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts are reduced to 64-bit fingerprints map-side. Fingerprints are deduplicated before the search,
so each is searched only once, regardless of how many copies the text has.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct

from truestars.llm.batches import offsets, row_hash, make_text_udf, unique_column_name
from truestars.llm.groups import assign_component_ids
from truestars.llm.pigeonhole import BITS, find_hamming_links
from truestars.llm.words import shingle_hashes
from truestars.operators.skew import salted_join
from truestars.sources.workspace import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint fingerprint of the bits set in over half of the text's shingle hashes.

    A null or blank text has no shingles, so its fingerprint is 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes, counts = shingle_hashes(texts, shingle_words)
        non_empty = np.flatnonzero(counts)
        starts = offsets(counts)[non_empty]
        result = np.zeros(len(texts), np.uint64)
        for bit in np.arange(BITS, dtype=np.uint64):
            votes = np.add.reduceat((hashes >> bit) & np.uint64(1), starts)
            result[non_empty[2 * votes > counts[non_empty]]] |= np.uint64(1) << bit
        return pa.array(result.view(np.int64))

    return make_text_udf(compute_fingerprints, "long", slice_bytes=1 << 18)(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs`.

    Fingerprints match if their Hamming distance is at most `max_distance`; no match is missed.
    `component_id` is the smallest `doc_id` in the connected component, including the row's own.
    Texts with no words all have fingerprint 0 and form one group. Duplicate rows are preserved.
    Rows with a null id match normally; `component_id` is null only if all ids in the group are.
    """
    rows = stage(docs.select("doc_id", simhash("text", shingle_words).alias("node")))
    aggregates = F.min("doc_id").alias("first_id"), count("*").alias("copies")
    nodes = stage(rows.groupBy("node").agg(*aggregates))
    components = assign_component_ids(
        nodes, stage(find_hamming_links(nodes, max_distance))
    )
    joined = salted_join(
        rows,
        components.select("node", "component_id"),
        ["node"],
        "left",
        spread_by=["doc_id"],
    )
    return joined.select(
        "doc_id",
        col("node").alias("fingerprint"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest `doc_id` in each group, preserving all columns.

    Null ids sort last, ties are broken by row hash, and identical rows are deduplicated. Texts are
    shuffled only if the set of ids to drop is too large for Spark to broadcast.
    """
    key = unique_column_name(docs, "row")
    row_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", row_hash(docs).alias("hash")
    )
    keyed = docs.withColumn(key, row_key)
    texts = keyed.select(col(key).alias("doc_id"), "text")
    groups = find_near_duplicate_groups(texts, shingle_words, max_distance)
    is_canonical = (col("doc_id") == col("component_id")).alias("leads")
    key_counts = groups.groupBy(col("doc_id").alias(key), is_canonical).count()
    duplicates = stage(key_counts.filter(~col("leads") | (col("count") > 1)))
    deduped = keyed.join(duplicates.select(key), key, "left_anti")
    keys_to_restore = duplicates.filter("leads").select(key)
    if not keys_to_restore.isEmpty():
        deduped = deduped.union(
            keyed.join(keys_to_restore, key, "left_semi").dropDuplicates([key])
        )
    return deduped.drop(key)
