"""Language identification using averaged subword embeddings (Joulin et al., 2017).

Each word's character n-grams are hashed into an embedding table. A text's mean embedding is passed
through a linear layer and a softmax. The embeddings and linear layer are trained with stochastic
gradient descent on a bounded sample. A validation split of that sample is used to calibrate the
probabilities and rejection thresholds.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    coalesce,
    col,
    create_map,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from truestars.llm.batches import (
    as_struct,
    offsets,
    parent_indices,
    concat_ranges,
    make_text_udf,
    sanitize_text,
)
from truestars.llm.words import extend_hash, index_words, join_words

UNDETERMINED = "und"

_PASSAGE_PATTERN = r"(?s).{1,200}(?=\s|$)|.{1,200}"
_LETTER_PATTERN = r"\p{L}"
_MAX_NGRAM_LENGTH = 4
_MAX_WINDOW_WORDS = 24
_ROW_BATCH_SIZE = 1 << 14
_LANGUAGE_BATCH_SIZE = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, training and calibration settings for the language classifier.

    The sample contains at most `max_passages` passages of up to 200 characters, drawn from any
    position in a text and balanced across languages. Thresholds are calibrated to reject at most
    a `false_rejections` fraction of correctly classified validation text, both for short windows
    and for passages with a `quoted_share` fraction in another language. A `lang` column with more
    than `max_languages` distinct values is assumed to be the wrong column and raises an error, as
    each language would have too few passages.
    """

    max_passages: int = 20_000
    max_languages: int = 2000
    bucket_bits: int = 17
    dimensions: int = 16
    steps: int = 800
    batch_size: int = 64
    learning_rate: float = 1.0
    false_rejections: float = 0.002
    quoted_share: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Predictions scoring below `threshold` are rejected.

    Softmax is overconfident on unseen languages, so `familiar` stores a bitmap of the n-grams seen
    in each language's training passages. A text is also rejected if the fraction of its n-grams
    unseen in the predicted language exceeds `max_novelty`.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0
    familiar: np.ndarray | None = None
    max_novelty: float = 1.0

    def identify(self, text: Column) -> Column:
        """Classify each text, returning a struct of `language`, `score` and `rejected`.

        `score` is the probability of the predicted language. Texts that are null or have no letters
        are labelled `und`, scored 0 and rejected. A model with no languages also labels all other
        texts `und`, but does not reject them. Ties go to the language that sorts first by name.
        """
        has_letter = coalesce(text.rlike(_LETTER_PATTERN), lit(False))
        fallback = struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
        fallback = fallback.withField("rejected", ~has_letter)
        if not self.languages:
            return fallback
        predict_udf = make_text_udf(
            self._best, "language string, score double, rejected boolean"
        )
        return when(has_letter, predict_udf(text)).otherwise(fallback)

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each row of mean embeddings."""
        logits = (means @ self.output).astype(np.float64) / self.temperature
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def mean_embeddings(self, texts: pa.Array) -> np.ndarray:
        """Return the mean n-gram embedding of each text."""
        return _Ngrams(texts, len(self.embeddings)).mean(self.embeddings)

    def novelty(self, ngrams: "_Ngrams", labels: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's n-grams unseen in training for the given language."""
        fractions = np.zeros(len(labels))
        unique_labels = np.unique(labels)
        for start in range(0, len(unique_labels), _LANGUAGE_BATCH_SIZE):
            batch_labels = unique_labels[start : start + _LANGUAGE_BATCH_SIZE]
            is_unseen = np.unpackbits(~self.familiar[batch_labels], axis=1).T.astype(
                np.float32, order="C"
            )
            fractions += (
                ngrams.mean(is_unseen) * (labels[:, None] == batch_labels)
            ).sum(axis=1)
        return fractions

    def _best(self, texts: pa.Array) -> pa.Array:
        ngrams = _Ngrams(texts, len(self.embeddings))
        probabilities = self.probabilities(ngrams.mean(self.embeddings))
        predictions = probabilities.argmax(axis=1)
        score = probabilities.max(axis=1)
        rejected = score < self.threshold
        if self.familiar is not None:
            rejected |= self.novelty(ngrams, predictions) > self.max_novelty
        language = pa.array(self.languages).take(predictions)
        return as_struct(language=language, score=score, rejected=rejected)


class _Ngrams:
    """Hashed n-grams for a batch of texts, computed once per distinct word."""

    def __init__(self, texts: pa.Array, num_buckets: int):
        self._words = index_words(texts)
        self.features, self._per_word = hash_subwords(self._words.distinct, num_buckets)

    def mean(self, table: np.ndarray) -> np.ndarray:
        """Look up each n-gram's row in `table` and return the mean per text."""
        words = self._words
        word_sums = _sum_rows(table, self.features, self._per_word)
        sums = _sum_rows(
            np.column_stack([word_sums, self._per_word]), words.ids, words.per_text
        )
        return sums[:, :-1] / np.maximum(sums[:, -1:], 1)


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a classifier on rows with a non-null `lang` and at least one letter in `text`.

    Duplicate texts count once. The model does not depend on row order or partitioning.
    """
    sample = _sample_passages(docs, config)
    languages = tuple(sorted(set(sample["lang"].to_pylist())))
    rng = np.random.default_rng(config.seed)
    # Initialise embeddings to zero so that unseen n-grams do not favour any language.
    model = LanguageModel(
        languages,
        embeddings=np.zeros((1 << config.bucket_bits, config.dimensions), np.float32),
        output=rng.normal(size=(config.dimensions, len(languages))).astype(np.float32),
    )
    if len(languages) < 2:
        return model
    train = sample.filter(pc.invert(sample["held_back"]))
    validation = sample.filter(sample["held_back"])
    if len(train["lang"].unique()) < len(languages) or not len(validation):
        train = validation = sample
    _run_gradient_descent(model, _WindowSampler(train, model), config, rng)
    calibrated = _calibrate_model(model, validation, train, config, rng)
    return _fit_novelty_detector(calibrated, validation, train, config)


def hash_subwords(words: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams of each word's lowercased letters, returning bucket IDs and counts per word.

    Words are padded with a space on both sides. `num_buckets` must be a power of two.
    """
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "")
    lengths = pc.utf8_length(letters).to_numpy().astype(np.int64)
    text = " " + join_words(letters)[0].decode() + " " * _MAX_NGRAM_LENGTH
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    bounds = offsets(lengths + 1)
    num_positions = bounds[-1]
    # Number of characters from each position up to and including the word's trailing space.
    remaining = np.repeat(
        np.where(lengths > 0, bounds[1:] + 1, 0), lengths + 1
    ) - np.arange(num_positions)

    hashes = np.zeros(num_positions, np.uint64)
    features = np.empty((num_positions, _MAX_NGRAM_LENGTH), np.int32)
    for i in range(_MAX_NGRAM_LENGTH):
        hashes = extend_hash(hashes, code_points[i : i + num_positions])
        features[:, i] = hashes >> np.uint64(65 - num_buckets.bit_length())
    is_valid = remaining[:, None] > np.arange(_MAX_NGRAM_LENGTH)
    is_valid[bounds[:-1], 0] = False
    return features[is_valid], np.diff(offsets(is_valid.sum(axis=1))[bounds])


class _WindowSampler:
    """Samples short word windows from labelled passages so that the model handles short texts."""

    def __init__(self, passages: pa.Table, model: LanguageModel):
        self._words = index_words(passages["passage"].combine_chunks())
        self._features, self._per_word = hash_subwords(
            self._words.distinct, len(model.embeddings)
        )
        self._labels = pc.index_in(
            passages["lang"], pa.array(model.languages)
        ).to_numpy()
        self._first_word = offsets(self._words.per_text)
        self._first_feature = offsets(self._per_word)

    def draw(self, count: int, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
        """Sample `count` windows and return their features, feature counts and language labels."""
        passage_ids = rng.integers(len(self._labels), size=count)
        word_counts = self._words.per_text[passage_ids]
        lengths = np.minimum(rng.integers(1, _MAX_WINDOW_WORDS + 1, count), word_counts)
        starts = self._first_word[passage_ids] + rng.integers(word_counts - lengths + 1)
        word_ids = self._words.ids[concat_ranges(starts, lengths)]
        features = self._features[
            concat_ranges(self._first_feature[word_ids], self._per_word[word_ids])
        ]
        sizes = np.diff(offsets(self._per_word[word_ids])[offsets(lengths)])
        return features, sizes, self._labels[passage_ids]


def _run_gradient_descent(
    model: LanguageModel,
    sampler: _WindowSampler,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Train `model` in place to minimise cross-entropy, with linear learning rate decay."""
    batch_size = config.batch_size
    for step in range(config.steps):
        features, sizes, labels = sampler.draw(batch_size, rng)
        buckets, columns = np.unique(features, return_inverse=True)
        counts = np.bincount(
            parent_indices(sizes) * len(buckets) + columns,
            minlength=batch_size * len(buckets),
        )
        frequencies = counts.reshape(batch_size, -1).astype(np.float32)
        frequencies /= np.maximum(sizes, 1)[:, None]
        means = frequencies @ model.embeddings[buckets]
        errors = model.probabilities(means).astype(np.float32)
        errors[np.arange(batch_size), labels] -= 1
        errors *= config.learning_rate * (1 - step / config.steps)
        # Embedding updates are sparse, so only the shared output layer's gradient is averaged.
        model.embeddings[buckets] -= frequencies.T @ (errors @ model.output.T)
        model.output[:] -= means.T @ errors / batch_size


def _calibrate_model(
    model: LanguageModel,
    validation: pa.Table,
    train: pa.Table,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> LanguageModel:
    """Return a copy of `model` with its temperature and threshold tuned on validation passages."""
    features, sizes, labels = _WindowSampler(validation, model).draw(4000, rng)
    means = _sum_rows(model.embeddings, features, sizes) / np.maximum(sizes, 1)[:, None]

    def loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(means)[np.arange(len(labels)), labels] + 1e-9
        ).sum()

    scaled = min(
        (replace(model, temperature=t) for t in np.geomspace(0.25, 8, 41)), key=loss
    )

    def fit_threshold(embeddings: np.ndarray, true_labels: np.ndarray) -> float:
        probabilities = scaled.probabilities(embeddings)
        correct_scores = probabilities.max(axis=1)[
            probabilities.argmax(axis=1) == true_labels
        ]
        return (
            float(np.quantile(correct_scores, config.false_rejections))
            if len(correct_scores)
            else 0.0
        )

    # For easily separable languages, calibrating only on monolingual windows would reject texts
    # that quote another language.
    mixed = _embed_mixed_language_passages(
        model, validation, train, config.quoted_share, rng
    )
    return replace(
        scaled, threshold=min(fit_threshold(means, labels), fit_threshold(*mixed))
    )


def _fit_novelty_detector(
    model: LanguageModel, validation: pa.Table, train: pa.Table, config: TrainingConfig
) -> LanguageModel:
    """Return a copy of `model` with n-gram bitmaps and a novelty threshold for unseen languages.

    Each validation passage is scored against its true language and against the best alternative,
    which simulates leaving the true language out of training. The threshold is the midpoint between
    the highest true-language median novelty and the lowest left-out median, with a margin of at
    least `quoted_share` above the former to allow for quotes in other languages.
    """
    num_buckets = len(model.embeddings)

    def build_ngram_bitmap(language: str) -> np.ndarray:
        passages = train.filter(pc.field("lang") == language)[
            "passage"
        ].combine_chunks()
        return np.packbits(
            np.bincount(_Ngrams(passages, num_buckets).features, minlength=num_buckets)
            > 0
        )

    model = replace(
        model, familiar=np.stack(list(map(build_ngram_bitmap, model.languages)))
    )
    ngrams = _Ngrams(validation["passage"].combine_chunks(), num_buckets)
    labels = pc.index_in(validation["lang"], pa.array(model.languages)).to_numpy()
    logits = ngrams.mean(model.embeddings) @ model.output
    logits[np.arange(len(labels)), labels] = -np.inf
    seen_medians, unseen_medians = (
        [np.median(novelty[labels == label]) for label in np.unique(labels)]
        for novelty in (
            model.novelty(ngrams, labels),
            model.novelty(ngrams, logits.argmax(axis=1)),
        )
    )
    margin = max((min(unseen_medians) - max(seen_medians)) / 2, config.quoted_share)
    return replace(model, max_novelty=float(max(seen_medians) + margin))


def _embed_mixed_language_passages(
    model: LanguageModel,
    passages: pa.Table,
    quote_pool: pa.Table,
    quote_fraction: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return embeddings and labels for `passages`, each mixed with a quote in another language."""
    languages = pa.array(model.languages)
    labels = pc.index_in(passages["lang"], languages).to_numpy()
    quote_labels = (labels + rng.integers(1, len(languages), len(labels))) % len(
        languages
    )
    pool_labels = pc.index_in(quote_pool["lang"], languages).to_numpy()
    counts = np.bincount(pool_labels)
    indices = offsets(counts)[quote_labels] + rng.integers(counts[quote_labels])
    quotes = quote_pool.take(np.argsort(pool_labels, kind="stable")[indices])
    original, quoted = (
        model.mean_embeddings(t["passage"].combine_chunks()) for t in (passages, quotes)
    )
    return (1 - quote_fraction) * original + quote_fraction * quoted, labels


def _sum_rows(
    table: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum `table[indices]` over consecutive segments of the given `lengths`."""
    sums = np.zeros((len(lengths), table.shape[1]))
    segment_ids = parent_indices(lengths)
    for start in range(0, len(indices), _ROW_BATCH_SIZE):
        batch = slice(start, start + _ROW_BATCH_SIZE)
        bounds = np.flatnonzero(np.diff(segment_ids[batch], prepend=-1))
        sums[segment_ids[batch][bounds]] += np.add.reduceat(
            table.take(indices[batch], 0), bounds
        )
    return sums


def _sample_passages(docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Collect passages round-robin from a seeded sample of texts, stratified by language."""
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    usable = labelled.filter(col("text").rlike(_LETTER_PATTERN))
    texts = usable.withColumn("draw", xxhash64(lit(config.seed), "text"))
    limit = config.max_languages
    counts = texts.groupBy("lang").agg(approx_count_distinct("draw")).take(limit + 1)
    if len(counts) > limit:
        raise ValueError(
            f"lang has over {limit} values; raise max_languages if all are languages"
        )
    quota = max(config.max_passages // max(len(counts), 1), 1)
    rates = [
        lit(value) for lang, count in counts for value in (lang, quota / max(count, 1))
    ]
    rate = create_map(*rates).cast("map<string,double>")[col("lang")]
    sampled = texts.filter(shiftrightunsigned("draw", 11) < rate * 2.0**53)

    chunks = regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0)
    chunked = sampled.select(
        "lang",
        "draw",
        F.filter(chunks, lambda p: p.rlike(_LETTER_PATTERN)).alias("all"),
    )
    passages = chunked.withColumn("count", size("all")).select(
        "lang", "draw", "count", posexplode("all").alias("place", "passage")
    )
    passage_rank = pmod(col("place") + pmod("draw", "count"), "count").alias("turn")
    is_validation = (pmod(xxhash64("draw"), lit(5)) == 0).alias("held_back")
    ranked = passages.select(passage_rank, "draw", "lang", "passage", is_validation)
    # Languages with few texts fill their quota with multiple passages per text.
    within_quota = ranked.filter(col("turn") < ceil(rate)).distinct()
    return (
        within_quota.orderBy("turn", "draw", "lang")
        .limit(config.max_passages)
        .toArrow()
    )
