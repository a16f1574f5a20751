"""Document likelihood under a unigram language model, marginalised over subword segmentations.

Each text is split into ASCII-lowercased, space-prefixed words followed by an end-of-sequence (EOS)
token. Pieces are independent (Kudo, 2018) and never cross word boundaries, so a text's probability
is the product of its word and EOS probabilities. Each distinct word is therefore scored only once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
    zeroifnull,
)

from truestars.llm.batches import (
    as_lists,
    as_struct,
    slice_by_size,
    parent_indices,
    sum_over_batches,
    make_text_udf,
    slice_texts,
    sanitize_text,
)
from truestars.llm.lattice import LatticeBuilder
from truestars.llm.vocabulary import Vocabulary
from truestars.llm.words import split_words
from truestars.operators.skew import salted_join
from truestars.sources.workspace import stage

MAX_BROADCAST_WORDS = 200_000

_MAX_BROADCAST_WORD_BYTES = 64
_LATTICE_BYTES = 1 << 16
_COUNTING_BYTES = 1 << 23
_MEASURES = ("n_known", "base_score", "score", "vocabulary_score")


@dataclass(frozen=True)
class TrainingTotals:
    """Text, token and distinct token counts for the training set. EOS counts as a token."""

    texts: int
    tokens: int
    distinct: int

    def base_score(self, count: Column) -> Column:
        """Return the log10 probability of a token seen `count` times, with add-0.5 smoothing."""
        return log10((count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    is_training: Column,
    num_iterations: int = 2,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Score every row of `docs`, training only on rows where `is_training` is true.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`
    and three log10 probabilities of the text:

    - `vocabulary_score`: using the original vocabulary scores;
    - `score`: after adapting those scores to the training texts with `num_iterations` rounds of
      expectation-maximisation (EM);
    - `base_score`: using plain word counts, as a baseline.

    A null or blank text is scored as a single EOS token. Duplicate rows are each counted and
    returned, and IDs may be null. With no training rows, the vocabulary scores are unchanged. A
    text without whitespace is a single word, scored window by window without truncation.

    Scores for up to `max_broadcast_words` of the most frequent words are broadcast in the UDF
    closure, and the remaining words are joined. This keeps most hot keys out of the join; frequent
    words too long to broadcast, such as URLs, are salted. Neither optimisation affects the results.
    """
    held_out = ~coalesce(is_training, lit(False))
    texts = docs.select(
        "doc_id", held_out.alias("held_out"), sanitize_text("text").alias("text")
    )
    counts = stage(count_words(texts))
    is_eos = col("word") == ""
    count = col("count")
    agg_exprs = F.sum(when(is_eos, count)), F.sum(count), count_if(count > 0)
    totals = TrainingTotals(*[value or 0 for value in counts.agg(*agg_exprs).first()])

    words = counts.filter(~is_eos)
    prior = vocabulary_log_probs(vocabulary)
    adapted = adapt_piece_probs(
        prior, words.filter(count > 0), totals.texts, vocabulary, num_iterations
    )
    lexicon = stage(_build_lexicon(words, totals, vocabulary, adapted, prior))
    doc_totals = _sum_over_words(texts, lexicon, max_broadcast_words)
    return doc_totals.select(
        "doc_id",
        "held_out",
        (col("n_words") + 1).alias("n_tokens"),
        (col("n_known") + min(totals.texts, 1)).cast("long").alias("n_known"),
        lit(totals.tokens).cast("long").alias("train_tokens"),
        (col("base_score") + totals.base_score(lit(totals.texts))).alias("base_score"),
        (col("score") + float(adapted[-1]) / math.log(10)).alias("score"),
        (col("vocabulary_score") + float(prior[-1]) / math.log(10)).alias(
            "vocabulary_score"
        ),
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Count each `word` in texts that are not `held_out` (`count`) and in all texts (`uses`).

    The empty string represents the EOS token.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mask, weight in (
                (pc.invert(batch["held_out"]), 1),
                (batch["held_out"], 0),
            ):
                for chunk in slice_texts(batch["text"].filter(mask), _COUNTING_BYTES):
                    words, counts = (
                        split_words(pc.ascii_lower(chunk))[0].value_counts().flatten()
                    )
                    words = pa.concat_arrays([words, pa.array([""])])
                    counts = np.append(counts, len(chunk))
                    yield pa.record_batch(
                        {"word": words, "count": counts * weight, "uses": counts}
                    )

    partial_counts = texts.select("held_out", "text").mapInArrow(
        count_partition, "word string, count long, uses long"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("count").alias("count"), F.sum("uses").alias("uses")
    )


def vocabulary_log_probs(vocabulary: Vocabulary) -> np.ndarray:
    """Convert vocabulary scores to normalised log probabilities, with EOS as the last entry.

    Unigram scores are already log probabilities. Merge ranks order pieces by frequency and are
    converted using Zipf's law. Byte pieces and EOS get the probability of the rarest piece.
    """
    is_text = np.array([*map(bool, vocabulary.pieces), False])
    scores = np.array([*vocabulary.scores, 0.0])[is_text]
    if vocabulary.ranked:
        scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
    log_weights = np.full(len(is_text), scores.min())
    log_weights[is_text] = scores
    return log_weights - np.logaddexp.reduce(log_weights)


def adapt_piece_probs(
    prior: np.ndarray,
    words: DataFrame,
    eos_count: int,
    vocabulary: Vocabulary,
    num_iterations: int,
) -> np.ndarray:
    """Fit piece log probabilities to the counts in `words` with EM, starting from `prior`.

    The set of pieces is fixed. The prior adds pseudocounts totalling the number of pieces, so no
    probability falls to zero.
    """
    builder = LatticeBuilder(vocabulary)

    def compute_expected_counts(log_probs: np.ndarray) -> np.ndarray:
        def compute_batch_counts(batch: pa.RecordBatch) -> np.ndarray:
            chunks = slice_by_size(
                pc.binary_length(batch["word"]).to_numpy(), _LATTICE_BYTES
            )
            counts = batch["count"].to_numpy()
            return sum(
                builder.build(batch["word"][chunk]).expected_uses(
                    log_probs, counts[chunk]
                )
                for chunk in chunks
            )

        return sum_over_batches(
            words.select("word", "count"), compute_batch_counts, len(prior)
        )

    adapted = prior
    for _ in range(num_iterations):
        piece_counts = compute_expected_counts(adapted) + len(prior) * np.exp(prior)
        piece_counts[-1] += eos_count
        adapted = np.log(piece_counts / piece_counts.sum())
    return adapted


def _build_lexicon(
    words: DataFrame,
    totals: TrainingTotals,
    vocabulary: Vocabulary,
    adapted: np.ndarray,
    prior: np.ndarray,
) -> DataFrame:
    """Build a lookup table of each word's contribution to the document measures."""
    builder = LatticeBuilder(vocabulary)

    def compute_marginals(batch: pa.Array) -> pa.Array:
        lattice = builder.build(batch)
        return as_struct(
            score=lattice.log_marginals(adapted) / math.log(10),
            vocabulary_score=lattice.log_marginals(prior) / math.log(10),
        )

    marginals_udf = make_text_udf(
        compute_marginals, "score double, vocabulary_score double", _LATTICE_BYTES
    )
    return words.withColumn("marginals", marginals_udf("word")).select(
        "word",
        "uses",
        (col("count") > 0).cast("double").alias("n_known"),
        totals.base_score(col("count")).alias("base_score"),
        "marginals.*",
    )


def _sum_over_words(
    texts: DataFrame, lexicon: DataFrame, max_broadcast_words: int
) -> DataFrame:
    """Compute `n_words` and sum the lexicon measures over the words of each text."""
    short_words = lexicon.filter(octet_length("word") <= _MAX_BROADCAST_WORD_BYTES)
    common = short_words.filter(
        col("uses") > _find_frequency_cutoff(short_words, max_broadcast_words)
    ).toArrow()

    def sum_common_words(batch: pa.Array) -> pa.Array:
        words, word_counts = split_words(pc.ascii_lower(batch))
        lookup_indices = (
            pc.index_in(words, value_set=common["word"]).fill_null(-1).to_numpy()
        )
        is_rare = lookup_indices < 0
        text_ids = parent_indices(word_counts)
        common_indices = lookup_indices[~is_rare]
        common_text_ids = text_ids[~is_rare]
        sums = {
            name: np.bincount(
                common_text_ids, common[name].to_numpy()[common_indices], len(batch)
            )
            + 0.0
            for name in _MEASURES
        }
        rare_counts = np.bincount(text_ids[is_rare], minlength=len(batch))
        rare_words = as_lists(words.filter(pa.array(is_rare)), rare_counts)
        return as_struct(n_words=word_counts, **sums, rare=rare_words)

    fields = ", ".join(f"{name} double" for name in _MEASURES)
    sum_udf = make_text_udf(
        sum_common_words, f"n_words long, {fields}, rare array<string>", 1 << 22
    )
    common_sums = texts.withColumn("sums", sum_udf("text")).select(
        "doc_id", "held_out", "sums.*"
    )
    # Row IDs can change across task retries, so materialise them before using them as a join key.
    staged_sums = stage(common_sums.withColumn("row", monotonically_increasing_id()))
    exploded_rare_words = staged_sums.select("row", explode("rare").alias("word"))
    rare_sums = (
        salted_join(exploded_rare_words, lexicon, ["word"], spread_by=["row"])
        .groupBy("row")
        .agg(*[F.sum(name).alias(f"rare_{name}") for name in _MEASURES])
    )
    total_exprs = {name: col(name) + zeroifnull(f"rare_{name}") for name in _MEASURES}
    return (
        staged_sums.drop("rare").join(rare_sums, "row", "left").withColumns(total_exprs)
    )


def _find_frequency_cutoff(words: DataFrame, limit: int) -> int:
    """Return a frequency that at most `limit` words exceed, using a small log-scale histogram."""
    histogram = words.groupBy(floor(8 * log2("uses"))).agg(F.max("uses"), F.count("*"))
    cumulative_count = 0
    for _, max_frequency, bin_count in sorted(histogram.collect(), reverse=True):
        cumulative_count += bin_count
        if cumulative_count > limit:
            return max_frequency
    return 0
