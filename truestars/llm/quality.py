"""Quality-based document selection with importance resampling (DSIR; Xie et al., 2023).

Fits two bag-of-n-grams models over hashed features: a target model on text labelled high quality,
and a raw model on the full corpus. A document's importance weight is the ratio of its target and
raw probabilities, normalized to a fixed length. Adding Gumbel noise to the log weights and taking
the top k samples k documents without replacement, in proportion to their weights.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from truestars.llm.batches import (
    offsets,
    parent_indices,
    sum_over_batches,
    make_text_udf,
    slice_texts,
    sanitize_text,
)
from truestars.llm.words import extend_hash, index_words, join_words, span_hashes
from truestars.operators.quantiles import table_quantiles
from truestars.sources.workspace import stage

MAX_LABELS = 200_000
BUCKET_BITS = 14

# Log weights are normalized to this many words so that document length does not dominate.
PASSAGE_WORDS = 128
# Sentinel log weight for texts with no words; lower than any other log weight.
EMPTY_LOG_WEIGHT = -1e6

_REPEAT_MARKER = 1


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw probability for each hashed feature."""

    log_ratios: np.ndarray

    def log_weight(self, text: Column | str) -> Column:
        """Compute the log importance weight of the full text."""
        return make_text_udf(self._log_weights, "double")(text)

    def _log_weights(self, texts: pa.Array) -> pa.Array:
        features, word_counts = hash_ngrams(texts)
        sums = np.bincount(
            parent_indices(word_counts), sum(self.log_ratios[features]), len(texts)
        )
        normalized = sums * PASSAGE_WORDS / np.maximum(word_counts, 1)
        return pa.array(np.where(word_counts > 0, normalized, EMPTY_LOG_WEIGHT))


@dataclass(frozen=True)
class ResampleResult:
    """The fitted model, per-document weights and sample key cutoff of a resampling run."""

    model: ImportanceModel
    weights: DataFrame
    cutoff: Column
    seed: int

    def verdicts(self) -> DataFrame:
        """Return `doc_id`, `log_weight`, `sample_key` and the `kept` flag for each document."""
        key = col("log_weight") + col("noise")
        return self.weights.select(
            "doc_id",
            "log_weight",
            key.alias("sample_key"),
            (key >= self.cutoff).alias("kept"),
        )

    def kept(self, docs: DataFrame) -> DataFrame:
        """Filter the original `docs` to the sample. Recomputes weights to avoid shuffling text."""
        return docs.filter(
            self.model.log_weight("text") + _gumbel_noise(self.seed) >= self.cutoff
        )


def resample(
    docs: DataFrame,
    labels: DataFrame,
    keep: int | None = None,
    seed: int = 0,
    max_labels: int = MAX_LABELS,
) -> ResampleResult:
    """Sample `keep` documents that resemble those whose `quality` in `labels` is 1.

    `keep` defaults to the number of documents above the weight threshold that best separates
    positive from negative labels, or to all documents if either class is missing. The model
    overfits its training texts, so a third of the positive labels are held out to choose that
    threshold. The raw model, weights and sampling cover all documents. At most `max_labels` labels
    are sampled.

    Null or blank texts are never selected. Null labels and label ids are ignored. Conflicting
    labels are resolved by majority vote, and ties count as unlabelled. Rows with the same id and
    text share a sample key and are kept or dropped together, so the sample may slightly exceed
    `keep`.
    """
    sampled_labels = broadcast(_sample_labels(labels, max_labels, seed))
    noise = _gumbel_noise(seed).alias("noise")
    rows = docs.select("doc_id", sanitize_text("text").alias("text"), noise)
    rows = rows.join(sampled_labels, "doc_id", "left")
    model = fit_importance_model(rows, col("in_target"))
    weighted = rows.withColumn("log_weight", model.log_weight("text"))
    weights = stage(weighted.drop("text"))
    eligible = weights.filter(col("log_weight") > EMPTY_LOG_WEIGHT)
    keep = _count_above_best_threshold(eligible) if keep is None else keep
    return ResampleResult(model, weights, _kth_largest_key(eligible, keep), seed)


def fit_importance_model(docs: DataFrame, in_target: Column) -> ImportanceModel:
    """Fit the target and raw models in one pass. All ratios are 1 if there is no target text."""
    size = 1 << BUCKET_BITS

    def count_features(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros((2, size))
        target_flags = batch["in_target"].to_numpy(zero_copy_only=False)
        for flag in (0, 1):
            for texts in slice_texts(
                batch["text"].filter(pa.array(target_flags == flag))
            ):
                counts[flag] += np.bincount(
                    hash_ngrams(texts)[0].ravel(), minlength=size
                )
        return counts.ravel()

    flag = coalesce(in_target, lit(False)).alias("in_target")
    totals = sum_over_batches(
        docs.select(flag, sanitize_text("text").alias("text")), count_features, 2 * size
    )
    non_target, target = totals.reshape(2, size)
    raw_probs = (non_target + target + 1) / (totals.sum() + size)
    # Smooth the target model toward the raw distribution where target counts are sparse.
    return ImportanceModel(
        np.log((target + size * raw_probs) / (target.sum() + size) / raw_probs)
    )


def hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a (3, n_words) array of feature buckets and the word count of each text.

    The rows hold each word's unigram, its bigram with the previous word, and the word-shape bigram.
    A word equal to the previous one is replaced by a repeat marker. Shapes and the marker let
    low-quality patterns generalize to words that appear in no labelled text.
    """
    words = index_words(texts)
    data, word_offsets = join_words(words.distinct)
    starts = word_offsets[:-1]
    ends = word_offsets[1:] - 1
    unigrams = span_hashes(data, starts, ends)[words.ids]
    text_starts = offsets(words.per_text)[:-1][words.per_text > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[text_starts] = 0
        return shifted

    shapes = _hash_word_shapes(data, starts, ends)[words.ids]
    is_repeat = unigrams == lag(unigrams)
    unigrams[is_repeat] = shapes[is_repeat] = _REPEAT_MARKER
    bigrams = [extend_hash(lag(values), values) for values in (unigrams, shapes)]
    buckets = np.stack([unigrams, *bigrams]) >> np.uint64(64 - BUCKET_BITS)
    return buckets.view(np.int64), words.per_text


def _hash_word_shapes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the class of each word's first and last byte: lowercase, uppercase, digit or symbol."""
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in (b"az", b"AZ", b"09"):
        char_classes[first : last + 1] = first
    char_classes[128:] = ord("a")
    raw = np.frombuffer(data, np.uint8)
    return extend_hash(
        char_classes[raw[starts]] << np.uint64(8), char_classes[raw[ends - 1]]
    )


def _gumbel_noise(seed: int) -> Column:
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12)
    return -log(-log((hash_bits + 0.5) / 2.0**52))


def _sample_labels(labels: DataFrame, max_labels: int, seed: int) -> DataFrame:
    votes = labels.groupBy("doc_id").agg(
        avg(col("quality").cast("double")).alias("share")
    )
    resolved = votes.filter(col("doc_id").isNotNull() & (col("share") != 0.5))
    sample = resolved.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(max_labels)
    is_positive = col("share") > 0.5
    in_target = is_positive & (pmod(F.hash(lit(seed), "doc_id"), lit(3)) > 0)
    return stage(
        sample.select("doc_id", is_positive.alias("good"), in_target.alias("in_target"))
    )


def _count_above_best_threshold(weights: DataFrame) -> int:
    """Count documents above the integer log-weight threshold that misclassifies the fewest labels.

    Log weights are length-normalized, so there are at most a few thousand bins. The threshold is
    the midpoint between the nearest negative label below it and the nearest positive label above.
    """
    histogram = weights.groupBy(floor("log_weight")).agg(
        count("*"), count_if(col("good") & ~col("in_target")), count_if(~col("good"))
    )
    bins, counts, n_pos, n_neg = (
        np.array(sorted(histogram.collect()), np.int64).reshape(-1, 4).T
    )
    if not (n_pos.any() and n_neg.any()):
        return int(counts.sum())
    errors = (offsets(n_pos) + n_neg.sum() - offsets(n_neg))[:-1]
    best_indices = np.flatnonzero(errors == errors.min())
    last_negative_bin = bins[best_indices[0] - 1] if best_indices[0] else -np.inf
    return int(counts[bins > (last_negative_bin + bins[best_indices[-1]]) / 2].sum())


def _kth_largest_key(weights: DataFrame, k: int) -> Column:
    total = weights.count()
    if k <= 0 or not total:
        return lit(float("inf"))
    if k >= total:
        return lit(EMPTY_LOG_WEIGHT / 2)
    keys = weights.select((col("log_weight") + col("noise")).alias("key"))
    return table_quantiles(keys, "key", [(total - k - 0.5) / (total - 1)])[0].upper
