"""Tests that evaluate models on held-out reviews or against NumPy reference solutions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from tests.builders import AS_OF, make_review, reviews, create_df
from tests.compare import assert_same_rows, collect_rows
from truestars.learning import abuse, profiles, supervised, text_models
from truestars.plans import inputs, models
from truestars.sources.tables import read_table

LABEL_SCHEMA = "review_seq long, label string"
VERDICT_SCHEMA = "review_seq long, is_abusive boolean"
PROFILE_SCHEMA = (
    "parent_asin string, review_count long, avg_rating double, rating_std double, "
    "verified_ratio double, recent_review_ratio double, repeat_reviewer_ratio double"
)


def to_indexed_pandas(df, key="review_seq"):
    return df.toArrow().to_pandas().set_index(key).sort_index()


def override_holdout_values(value, column_name):
    return when(col("review_seq") % 5 == 0, value).otherwise(col(column_name))


def build_feature_matrix(scored_df):
    rated = to_indexed_pandas(scored_df, "parent_asin").dropna(subset="avg_rating")
    return rated.assign(log_review_count=np.log1p(rated.review_count))[
        list(profiles.PROFILE_FEATURES)
    ]


def test_sentiment_model_meets_holdout_recall_threshold(
    spark, tables_of_two_sizes, tmp_path
):
    results = to_indexed_pandas(
        models.learn_review_sentiment(spark, tables_of_two_sizes, str(tmp_path))
    )
    holdout = results[results.held_out].dropna(subset="label")
    recall = (holdout.label == holdout.predicted_label).groupby(holdout.label).mean()
    assert results.predicted_label.notna().all()
    assert len(recall) == 3 and recall.mean() >= 0.7
    reported = pd.read_parquet(tmp_path / "held_out_quality").set_index("label").recall
    assert reported.to_dict() == pytest.approx(recall.to_dict())


def test_rating_model_beats_mean_baseline(spark, tables_of_two_sizes, tmp_path):
    results = to_indexed_pandas(
        models.learn_rating_from_text(spark, tables_of_two_sizes, str(tmp_path))
    )
    holdout = results[results.held_out].dropna(subset="user_rating")
    rmse = np.sqrt(((holdout.user_rating - holdout.predicted_rating) ** 2).mean())
    baseline_rmse = np.sqrt(
        (
            (holdout.user_rating - results[~results.held_out].user_rating.mean()) ** 2
        ).mean()
    )
    assert rmse <= 0.8 * baseline_rmse
    assert results.predicted_rating.between(1, 5).all()
    assert results.is_inconsistent.equals(
        (results.user_rating - results.predicted_rating).abs() >= 2
    )
    reported = pd.read_parquet(tmp_path / "held_out_quality").iloc[0]
    assert (reported.rmse, reported.baseline_rmse) == pytest.approx(
        (rmse, baseline_rmse)
    )


def test_abuse_model_meets_holdout_auc_threshold(spark, tables_of_two_sizes, tmp_path):
    results = to_indexed_pandas(
        models.learn_suspicious_reviews(spark, tables_of_two_sizes, str(tmp_path))
    )
    holdout = results[results.held_out].dropna(subset="is_abusive")
    is_abusive = holdout.is_abusive.astype(bool)
    scores = holdout.abuse_probability
    auc = (
        np.sign(
            np.subtract.outer(scores[is_abusive].values, scores[~is_abusive].values)
        ).mean()
        + 1
    ) / 2
    assert results.abuse_probability.between(0, 1).all()
    assert auc >= 0.85
    assert pd.read_parquet(tmp_path / "held_out_quality").auc[0] == pytest.approx(auc)


def test_holdout_labels_do_not_leak_into_sentiment_model(spark, odd_tables):
    reviews_df = inputs.reviews(spark, odd_tables)
    labels_df = read_table(spark, odd_tables, "sentiment_labels")
    before, after = (
        text_models.predict_sentiment(reviews_df, df).select(
            "review_seq", "predicted_label"
        )
        for df in (
            labels_df,
            labels_df.withColumn("label", override_holdout_values("negative", "label")),
        )
    )
    assert_same_rows(before, after)


def test_holdout_ratings_do_not_leak_into_rating_model(spark, odd_tables):
    reviews_df = inputs.reviews(spark, odd_tables)
    before, after = (
        text_models.predict_rating(df).select("review_seq", "predicted_rating")
        for df in (
            reviews_df,
            reviews_df.withColumn("rating", override_holdout_values(1.0, "rating")),
        )
    )
    assert_same_rows(before, after)


def test_holdout_verdicts_do_not_leak_into_abuse_model(spark, odd_tables):
    reviews_df = inputs.reviews(spark, odd_tables)
    verdicts_df = read_table(spark, odd_tables, "moderation_verdicts")
    before, after = (
        collect_rows(
            abuse.predict_abuse(reviews_df, df).select(
                "review_seq", "abuse_probability"
            )
        )
        for df in (
            verdicts_df,
            verdicts_df.withColumn(
                "is_abusive", override_holdout_values(True, "is_abusive")
            ),
        )
    )
    assert_same_rows(before, after)
    assert len(before) == reviews_df.count() and all(
        0 <= probability <= 1 for _, probability in before
    )


def test_sentiment_model_handles_missing_classes_and_negation(spark):
    texts = ["good", "not good", "It isn't good.", "<b>GOOD</b>", "Not cheap, but good"]
    reviews_df = reviews(
        spark, [make_review(seq, text=text) for seq, text in enumerate(texts, 1)]
    )

    def fit_predict(*labels):
        return list(
            to_indexed_pandas(
                text_models.predict_sentiment(
                    reviews_df, create_df(spark, LABEL_SCHEMA, labels)
                )
            ).predicted_label
        )

    two_class_predictions = fit_predict((1, "positive"), (2, "negative"))
    assert two_class_predictions == [
        "positive",
        "negative",
        "negative",
        "positive",
        "positive",
    ]
    assert fit_predict((1, "positive")) == ["positive"] * 5
    assert fit_predict((5, "positive")) == ["neutral"] * 5


def test_word_outside_top_5000_affects_sentiment_and_rating_predictions(spark):
    filler_text = " ".join(f"filler{n}" for n in range(6000))
    samples = [
        (1, filler_text, 5),
        (2, filler_text, 1),
        (3, "splendid", 5),
        (4, "wretched", 1),
    ]
    samples += [(5, "Splendid!", 3), (10, "Wretched!", 3)]
    reviews_df = reviews(
        spark,
        [make_review(n, user=f"u{n}", text=text, rating=r) for n, text, r in samples],
    )
    labels_df = create_df(
        spark, LABEL_SCHEMA, zip(range(1, 5), ["positive", "negative"] * 2)
    )
    sentiments = to_indexed_pandas(
        text_models.predict_sentiment(reviews_df, labels_df)
    ).predicted_label
    assert (sentiments[5], sentiments[10]) == ("positive", "negative")
    ratings = to_indexed_pandas(text_models.predict_rating(reviews_df)).predicted_rating
    assert ratings[5] > 3.5 > 2.5 > ratings[10]


def test_fit_raises_when_not_converged(spark, odd_tables, monkeypatch):
    for module in (text_models, supervised):
        monkeypatch.setattr(module, "MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="not converged"):
        text_models.predict_rating(inputs.reviews(spark, odd_tables))


def test_models_handle_minimal_or_empty_training_data(spark):
    reviews_df = reviews(
        spark,
        [
            make_review(1),
            make_review(2, None, None, rating=None, text=None, timestamp=None),
        ],
    )
    assert list(
        to_indexed_pandas(text_models.predict_rating(reviews_df)).predicted_rating
    ) == [4.0, 4.0]
    assert list(
        to_indexed_pandas(
            text_models.predict_rating(reviews_df.where("review_seq = 2"))
        ).predicted_rating
    ) == [3.0]
    for verdict, probability in ((None, 0.5), (False, 0.0), (True, 1.0)):
        predictions_df = abuse.predict_abuse(
            reviews_df, create_df(spark, VERDICT_SCHEMA, [(1, verdict)])
        )
        assert (
            list(to_indexed_pandas(predictions_df).abuse_probability)
            == [probability] * 2
        )


def test_rating_biases_match_ridge_regression_solution(spark, odd_tables):
    ratings = to_indexed_pandas(
        inputs.kept(spark, odd_tables, "user_id", "user_rating")
    ).dropna()
    ratings = ratings[ratings.user_rating.between(1, 5)]
    one_hot = {
        "user": pd.get_dummies(ratings.user_id),
        "product": pd.get_dummies(ratings.parent_asin),
    }
    design_matrix = pd.concat(one_hot, axis=1).astype(float)
    x = design_matrix.values
    mean = ratings.user_rating.mean()
    biases = np.linalg.solve(
        x.T @ x + 5 * np.eye(x.shape[1]), x.T @ (ratings.user_rating - mean)
    )

    actual = to_indexed_pandas(
        models.learn_rating_biases(spark, odd_tables), ["node_type", "node_id"]
    )
    assert len(actual) == len(biases)
    actual = actual.loc[design_matrix.columns]
    np.testing.assert_allclose(actual.adjusted_rating, mean + biases, rtol=0, atol=1e-8)
    np.testing.assert_allclose(
        actual.avg_rating * actual.rating_count, x.T @ ratings.user_rating
    )


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, sample_tables):
    scored_df = inputs.scored(spark, sample_tables, AS_OF)
    singular_df = scored_df.withColumns(
        {"rating_std": lit(0.1), "verified_ratio": col("avg_rating") / 7}
    )
    for products_df, rank in ((scored_df, 6), (singular_df, 4)):
        x = build_feature_matrix(products_df)
        centred = (x - x.mean()).values
        inv_cov = np.linalg.pinv(centred.T @ centred / len(x), rcond=1e-10)
        actual = to_indexed_pandas(
            profiles.detect_product_anomalies(products_df), "parent_asin"
        )
        np.testing.assert_allclose(
            actual.anomaly_score, (centred @ inv_cov * centred).sum(axis=1)
        )
        assert actual.anomaly_score.mean() == pytest.approx(rank)
        assert actual.is_anomaly.equals(actual.anomaly_score > 22.46)


def test_segments_are_compact_and_assigned_by_nearest_centroid(
    spark, sample_tables, tmp_path
):
    actual = to_indexed_pandas(
        models.learn_product_segments(spark, sample_tables, AS_OF, str(tmp_path)),
        "parent_asin",
    )
    x = build_feature_matrix(inputs.scored(spark, sample_tables, AS_OF))
    z = (x - x.mean()) / x.std(ddof=0)
    centroids = z.groupby(actual.segment_no).mean()
    distances = np.linalg.norm(z.values[:, None] - centroids.values, axis=2)
    np.testing.assert_allclose(
        actual.distance, distances[np.arange(len(z)), actual.segment_no]
    )
    assert (actual.distance**2).sum() <= 0.5 * (z.values**2).sum()
    assert (distances.argmin(axis=1) == actual.segment_no).mean() >= 0.97
    assert pd.read_parquet(tmp_path / "segments").product_count.sum() == len(z)


@pytest.mark.parametrize("ratings", [[], [4.0], [4.0, 4.0, None], [1.0, 5.0, 5.0]])
def test_segmentation_and_anomaly_detection_handle_few_products(spark, ratings):
    rows = [(str(n), 1, rating, 0.0, 1.0, 0.0, 0.0) for n, rating in enumerate(ratings)]
    scored_df = create_df(spark, PROFILE_SCHEMA, rows)
    rated_count = len(ratings) - ratings.count(None)
    assert_same_rows(
        profiles.segment_products(scored_df).select("distance"), [(0.0,)] * rated_count
    )
    assert_same_rows(
        profiles.detect_product_anomalies(scored_df).select("is_anomaly"),
        [(False,)] * rated_count,
    )
