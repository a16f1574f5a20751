"""Predict the probability that a review is paid or coordinated, using moderator labels."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    length,
    lit,
    log,
    log1p,
    lower,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from truestars.columns import PRODUCT, REVIEW_SEQ, USER
from truestars.functions import lists
from truestars.functions.numbers import clip, fraction_where, sum_or_zero
from truestars.functions.text import strip
from truestars.functions.times import utc_day
from truestars.learning.supervised import (
    MAX_ITERATIONS,
    require_converged,
    get_training_rows,
    add_holdout_flag,
)
from truestars.operators.ordered import with_preceding_aggregates
from truestars.operators.reviews import cast_reviews
from truestars.operators.skew import salted_join, find_hot_keys
from truestars.sources.workspace import materialize

# Shorter texts are often identical by coincidence, so they do not count as duplicates.
_MIN_DUPLICATE_TEXT_LENGTH = 30

# Grouping keys for the aggregate features joined to each review.
_CONTEXT_KEYS = {
    "user": [USER],
    "product": [PRODUCT],
    "day": [PRODUCT, "day"],
    "copies": ["wording"],
}


def build_behaviour_features(reviews: DataFrame) -> DataFrame:
    """Build non-null `signals` from review, user, product, product-day and duplicate features."""
    text = lower(strip("review_text"))
    review_features = {
        "stars": (clip(col("user_rating"), 1.0, 5.0) - 3) / 2,
        "extreme": col("user_rating").isin(1, 5),
        "verified": col("verified_purchases"),
        "votes": log1p(greatest("helpful_votes", lit(0))),
        "images": lists.length("images_link") > 0,
        "text_length": log1p(length(text)),
    }
    rows = materialize(
        cast_reviews(reviews).select(
            REVIEW_SEQ,
            PRODUCT,
            USER,
            utc_day("date_reviewed").alias("day"),
            when(length(text) >= _MIN_DUPLICATE_TEXT_LENGTH, xxhash64(text)).alias(
                "wording"
            ),
            *[value.alias(name) for name, value in review_features.items()],
        )
    )
    aggregates = {
        "size": log(count("*")),
        "verified": fraction_where("verified"),
        "stars": avg("stars"),
    }
    joined, feature_names = rows, list(review_features)
    for context, keys in _CONTEXT_KEYS.items():
        context_features = {
            f"{context}_{name}": value for name, value in aggregates.items()
        }
        groups = rows.dropna(subset=keys).groupBy(*keys)
        lookup = groups.agg(
            *[value.alias(name) for name, value in context_features.items()]
        )
        hot_keys = find_hot_keys(rows, keys)
        joined = salted_join(
            joined, lookup, keys, "left", spread_by=[REVIEW_SEQ], hot=hot_keys
        )
        feature_names += context_features
    signals = array(*[zeroifnull(col(name).cast("double")) for name in feature_names])
    return joined.select(REVIEW_SEQ, PRODUCT, signals.alias("signals"))


def predict_abuse(
    reviews: DataFrame, verdicts: DataFrame, reg_param: float = 0.01
) -> DataFrame:
    """Return each review with its label, if any, and a logistic regression `abuse_probability`."""
    label = col("is_abusive").cast("int").alias("label")
    labels = verdicts.select(REVIEW_SEQ, "is_abusive", label)
    dataset = materialize(
        build_behaviour_features(reviews).join(labels, REVIEW_SEQ, "left")
    )
    rows = add_holdout_flag(dataset).withColumn(
        "features", array_to_vector(col("signals"))
    )
    training = get_training_rows(rows, "label")

    probability = lit(0.5)
    if not training.isEmpty():
        model = LogisticRegression(
            regParam=reg_param, maxIter=MAX_ITERATIONS, tol=1e-5
        ).fit(training)
        require_converged("abuse model", model.summary.totalIterations)
        rows = model.transform(rows)
        # Use 1 - P(class 0): a model trained without abusive examples has only that class.
        probability = 1 - vector_to_array(col("probability"))[0]
    return rows.select(
        REVIEW_SEQ,
        PRODUCT,
        "is_abusive",
        "held_out",
        probability.alias("abuse_probability"),
    )


def held_out_auc(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC on the labeled holdout set, counting ties as 0.5."""
    positives = col("abusive")
    negatives = col("honest")
    counts_by_score = (
        predictions.filter("held_out")
        .dropna(subset="is_abusive")
        .groupBy("abuse_probability")
        .agg(
            count_if("is_abusive").alias("abusive"),
            count_if(~col("is_abusive")).alias("honest"),
        )
    )
    ranked = with_preceding_aggregates(
        counts_by_score, [], ["abuse_probability"], {"honest_below": negatives}
    )
    concordant_pairs = F.sum(positives * (col("honest_below") + negatives / 2))
    return ranked.agg(
        sum_or_zero(positives).alias("abusive_count"),
        sum_or_zero(negatives).alias("honest_count"),
        try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
    )
