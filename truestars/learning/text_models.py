"""Models that predict a review's sentiment or rating from its text alone."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    lit,
    sqrt,
    var_pop,
    when,
)

from truestars.columns import PRODUCT, REVIEW_SEQ
from truestars.functions.numbers import clip, fraction_where
from truestars.insights.sentiment import NEUTRAL, NEUTRAL_RATING, get_majority_labels
from truestars.learning.supervised import (
    MAX_ITERATIONS,
    require_converged,
    fit_count_vectorizer,
    get_training_rows,
    add_holdout_flag,
    add_hashed_terms,
)
from truestars.operators.reviews import deduplicate_reviews, cast_reviews
from truestars.sources.workspace import materialize, stage

RATING_MISMATCH_THRESHOLD = 2


def predict_sentiment(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each review with its annotated `label`, if any, and a text-based `predicted_label`.

    Uses naive Bayes, which trains in a single counting pass. Class weights are balanced so that
    the minority neutral and negative classes are not under-predicted.
    """
    majority_labels = stage(get_majority_labels(labels))
    texts = cast_reviews(reviews).select(REVIEW_SEQ, "review_text")
    examples = texts.join(
        get_training_rows(add_holdout_flag(majority_labels), "label"), REVIEW_SEQ
    )
    training = materialize(add_hashed_terms(examples).select("label", "terms"))

    rows = add_hashed_terms(texts)
    predicted = lit(NEUTRAL)
    if vectorizer := fit_count_vectorizer(training):
        class_sizes = dict(sorted(training.groupBy("label").count().collect()))
        classes = lit(list(class_sizes))
        class_index = (array_position(classes, col("label")) - 1).cast("int")
        weights = lit(
            [min(class_sizes.values()) / size for size in class_sizes.values()]
        )
        balanced = training.withColumns(
            {"label": class_index, "weight": weights[class_index]}
        )
        naive_bayes = NaiveBayes(featuresCol="term_counts", weightCol="weight")
        rows = Pipeline(stages=[vectorizer, naive_bayes]).fit(balanced).transform(rows)
        predicted = classes[col("prediction").cast("int")]
    # Predict before joining to avoid shuffling the review text.
    predictions = add_holdout_flag(
        rows.select(REVIEW_SEQ, predicted.alias("predicted_label"))
    )
    joined = predictions.join(majority_labels, REVIEW_SEQ, "left")
    return joined.select(REVIEW_SEQ, "label", "held_out", "predicted_label")


def recall_per_class(predictions: DataFrame) -> DataFrame:
    """Return the review count and recall for each label in the holdout set."""
    holdout = predictions.filter("held_out").dropna(subset="label").groupBy("label")
    is_correct = col("predicted_label") == col("label")
    return holdout.agg(
        count("*").alias("review_count"), fraction_where(is_correct).alias("recall")
    )


def predict_rating(reviews: DataFrame, reg_param: float = 0.2) -> DataFrame:
    """Predict each deduplicated review's rating from its text and flag large mismatches.

    Uses ridge regression on L2-normalized term counts.
    """
    rating = col("user_rating")
    deduplicated = deduplicate_reviews(reviews, [PRODUCT, "user_rating", "review_text"])
    cleaned = deduplicated.withColumn("user_rating", when(rating.between(1, 5), rating))
    rows = materialize(add_hashed_terms(add_holdout_flag(cleaned)))
    training = get_training_rows(rows, "user_rating")
    mean = training.agg(avg(rating)).first()[0]

    predicted = lit(float(mean or NEUTRAL_RATING))
    if vectorizer := fit_count_vectorizer(training):
        normalizer = Normalizer(inputCol="term_counts", outputCol="features")
        # Regularizing standardized features keeps convergence fast, even with very rare terms.
        ridge = LinearRegression(
            labelCol="user_rating",
            regParam=reg_param,
            solver="l-bfgs",
            maxIter=MAX_ITERATIONS,
        )
        model = Pipeline(stages=[vectorizer, normalizer, ridge]).fit(training)
        require_converged("rating model", model.stages[-1].summary.totalIterations)
        rows = model.transform(rows)
        predicted = clip(col("prediction"), 1.0, 5.0)
    is_mismatch = F.abs(rating - col("predicted_rating")) >= RATING_MISMATCH_THRESHOLD
    return rows.select(
        REVIEW_SEQ, PRODUCT, rating, "held_out", predicted.alias("predicted_rating")
    ).withColumn("is_inconsistent", is_mismatch.eqNullSafe(True))


def rating_error(predictions: DataFrame) -> DataFrame:
    """Return the holdout RMSE of the model and of a baseline that predicts the training mean."""
    holdout_rating = when(col("held_out"), col("user_rating"))
    training_mean = avg(when(~col("held_out"), col("user_rating")))
    return predictions.agg(
        count(holdout_rating).alias("review_count"),
        sqrt(avg((holdout_rating - col("predicted_rating")) ** 2)).alias("rmse"),
        sqrt(
            var_pop(holdout_rating) + (avg(holdout_rating) - training_mean) ** 2
        ).alias("baseline_rmse"),
    )
