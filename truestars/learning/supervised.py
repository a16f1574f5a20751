"""Shared utilities for supervised models: the holdout split and text feature extraction."""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from truestars.columns import REVIEW_SEQ
from truestars.functions.markup import normalize_text
from truestars.functions.text import words

# Every review gets a prediction, but one in five is held out of training for evaluation.
HOLDOUT_MODULUS = 5

# Feature hashing includes every term, regardless of its frequency or the vocabulary size.
TERM_BUCKETS = 1 << 18
MAX_ITERATIONS = 500

# Matches from a negation to the end of its clause.
_NEGATION_SCOPE_PATTERN = (
    r"(?:\b(?:not|no|never|hardly|barely|without)|n['’]t)\b[^.,;:!?\n]*+"
)


def add_holdout_flag(rows: DataFrame) -> DataFrame:
    """Add a `held_out` flag marking the reviews excluded from training."""
    return rows.withColumn("held_out", col(REVIEW_SEQ) % HOLDOUT_MODULUS == 0)


def get_training_rows(rows: DataFrame, label_column: str) -> DataFrame:
    """Return the rows that have a non-null `label_column` and are not held out."""
    return rows.filter(col(label_column).isNotNull() & ~col("held_out"))


def add_hashed_terms(reviews: DataFrame) -> DataFrame:
    """Replace `review_text` with hashed `terms`, treating negated words as distinct terms."""
    negated_text = array_join(
        regexp_extract_all("_text", lit(_NEGATION_SCOPE_PATTERN), 0), " "
    )
    terms = concat(
        words(regexp_replace("_text", _NEGATION_SCOPE_PATTERN, " ")),
        transform(words(negated_text), lambda word: concat(lit("not "), word)),
    )
    normalized = reviews.withColumn("_text", normalize_text("review_text"))
    buckets = transform(
        terms, lambda term: pmod(F.hash(term), TERM_BUCKETS).cast("string")
    )
    return normalized.withColumn("terms", buckets).drop("review_text", "_text")


def fit_count_vectorizer(training: DataFrame) -> CountVectorizerModel | None:
    """Build a `term_counts` vectorizer from all training terms, or return None if there are none.

    The vocabulary has one entry per bucket seen in training, so `TERM_BUCKETS` bounds model size.
    """
    buckets = (
        training.select(explode("terms")).distinct().toArrow().column(0).to_pylist()
    )
    if not buckets:
        return None
    return CountVectorizerModel.from_vocabulary(sorted(buckets), "terms", "term_counts")


def require_converged(model_name: str, iterations: int) -> None:
    """Raise an error if training stopped at `MAX_ITERATIONS` instead of converging."""
    if iterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the {model_name} has not converged after {iterations} iterations"
        )
