"""Tests for language identification, evaluated on held-out texts."""

import math
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.builders import evaluate_expression
from tests.llm.corpus import SYLLABLES, create_documents_df, generate_prose
from truestars.llm.language import (
    LanguageModel,
    TrainingConfig,
    _run_gradient_descent,
    fit_language_model,
)
from truestars.llm.queries import document_languages
from truestars.sources.tables import read_table

FAST_TRAINING = TrainingConfig(max_passages=300, steps=150)
UNDETERMINED_RESULT = {"language": "und", "score": 0.0, "rejected": True}


@pytest.fixture(scope="module")
def labelled(spark):
    doc_counts = {"ka": 600, "ro": 40, "zh": 5}
    rows = [
        (n, generate_prose(n, 60, lang), lang, "web")
        for lang in doc_counts
        for n in range(doc_counts[lang])
    ]
    rows += [
        (None, generate_prose(1, 60, "ro"), None, None),
        (1, None, "xx", "web"),
        (2, "12", "xx", ""),
    ]
    return create_documents_df(spark, rows + rows[:1] * 300).withColumn("draw", lit(0))


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, FAST_TRAINING)


def test_identifies_and_accepts_held_out_sample_documents(spark, sample_tables):
    labels_df = read_table(spark, sample_tables, "documents").select("doc_id", "lang")
    predictions_pdf = (
        document_languages(spark, sample_tables).join(labels_df, "doc_id").toPandas()
    )
    held_out_pdf = predictions_pdf[predictions_pdf.held_out]
    assert (
        len(predictions_pdf) == labels_df.count()
        and 0.2 < predictions_pdf.held_out.mean() < 0.3
    )
    assert (held_out_pdf.lang == held_out_pdf.lang_pred).mean() >= 0.99
    assert (
        held_out_pdf.score.between(0, 1).all() and held_out_pdf.rejected.mean() <= 0.02
    )


def test_identifies_rare_languages_and_uses_full_text(spark, model):
    texts = [generate_prose(999, 30, lang).upper() for lang in SYLLABLES]
    texts.append(generate_prose(1, 3000, "ka") + " " + generate_prose(2, 60_000, "zh"))
    predictions = evaluate_expression(spark, model.identify, "string", texts)
    assert model.languages == tuple(SYLLABLES)
    assert [prediction["language"] for prediction in predictions] == [*SYLLABLES, "zh"]
    assert not any(prediction["rejected"] for prediction in predictions)


def test_rejects_texts_without_a_known_language(spark, model):
    *non_alphabetic, unknown = evaluate_expression(
        spark, model.identify, "string", [None, "", "1 ?! 😀", "αβγ δε"]
    )
    assert non_alphabetic == [UNDETERMINED_RESULT] * 3
    assert unknown["rejected"] and unknown["language"] in SYLLABLES
    uniform_model = replace(model, embeddings=model.embeddings * 0)
    (tied,) = evaluate_expression(spark, uniform_model.identify, "string", ["ro"])
    assert tied == {"language": "ka", "score": pytest.approx(1 / 3), "rejected": True}
    assert evaluate_expression(spark, model.identify, "string", [None]) == [
        UNDETERMINED_RESULT
    ]


def test_rejects_mixed_texts_when_languages_are_well_separated(spark):
    rows = [
        (n, generate_prose(n, 60, lang), lang, "web")
        for lang in ("ka", "ro")
        for n in range(200)
    ]
    model = fit_language_model(create_documents_df(spark, rows), FAST_TRAINING)
    expected_rejections = {
        generate_prose(999, 30, "ro"): False,
        f"{generate_prose(1, 95, 'ka')} {generate_prose(2, 5, 'ro')}": False,
        f"{generate_prose(1, 55, 'ka')} {generate_prose(2, 45, 'ro')}": True,
        f"{generate_prose(1, 10, 'ka')} {generate_prose(2, 90, 'zh')}": True,
    }
    predictions = evaluate_expression(
        spark, model.identify, "string", expected_rejections
    )
    assert [prediction["rejected"] for prediction in predictions] == list(
        expected_rejections.values()
    )


@pytest.mark.parametrize("left_out", ["de", "es"])
def test_rejects_language_excluded_from_training(spark, sample_tables, left_out):
    docs = read_table(spark, sample_tables, "documents")
    is_unseen = col("lang") == left_out
    prediction = fit_language_model(docs.where(~is_unseen)).identify(col("text"))
    rejection_rates = dict(
        docs.groupBy(is_unseen).agg(avg(prediction["rejected"].cast("int"))).collect()
    )
    assert rejection_rates[True] >= 0.95 and rejection_rates[False] <= 0.02


def test_predictions_match_reference_mean_pooling_and_softmax(spark, model):
    def hash_ngrams(text):
        words = ("".join(filter(str.isalpha, word)) for word in text.lower().split())
        for letters in filter(None, words):
            for start in range(len(letters) + 1):
                state = 0
                for offset, character in enumerate(f" {letters} "[start : start + 4]):
                    state = (
                        ((state ^ state >> 29) + ord(character))
                        * 0x9E3779B97F4A7C15
                        % 2**64
                    )
                    yield from [state >> 47] * bool(start or offset)

    texts = ["ka Ro", "tita, 12 l'ore жи!", "a", "ka ka ka re\nre шу"]
    for text, prediction in zip(
        texts, evaluate_expression(spark, model.identify, "string", texts)
    ):
        mean_embedding = np.mean(
            [model.embeddings[bucket] for bucket in hash_ngrams(text)], axis=0
        )
        exp_logits = [
            math.exp(logit / model.temperature)
            for logit in mean_embedding @ model.output
        ]
        assert (
            prediction["language"] == model.languages[exp_logits.index(max(exp_logits))]
        )
        assert prediction["score"] == pytest.approx(
            max(exp_logits) / sum(exp_logits), rel=1e-4
        )


def test_training_step_matches_numerical_cross_entropy_gradient():
    rng = np.random.default_rng(0)
    features = np.array([0, 2, 2])
    initial = LanguageModel(
        ("a", "b"), rng.normal(size=(4, 3)), rng.normal(size=(3, 2))
    )
    updated = replace(
        initial, embeddings=initial.embeddings.copy(), output=initial.output.copy()
    )
    stub_sampler = SimpleNamespace(
        draw=lambda *_: (features, np.array([3]), np.array([1]))
    )
    _run_gradient_descent(
        updated, stub_sampler, TrainingConfig(steps=1, batch_size=1), rng
    )

    def compute_loss(model):
        logits = model.embeddings[features].mean(axis=0) @ model.output
        return np.log(np.exp(logits).sum()) - logits[1]

    for name in ("embeddings", "output"):
        before = getattr(initial, name)
        after = getattr(updated, name)
        for index in np.ndindex(before.shape):
            perturbed = before.copy()
            perturbed[index] += 1e-6
            gradient = (
                compute_loss(replace(initial, **{name: perturbed}))
                - compute_loss(initial)
            ) / 1e-6
            assert before[index] - after[index] == pytest.approx(gradient, abs=1e-4)


def test_raises_when_max_languages_is_exceeded(labelled):
    with pytest.raises(ValueError, match="raise max_languages"):
        fit_language_model(labelled, TrainingConfig(max_languages=2))


def test_model_is_independent_of_partitioning(labelled, model):
    refitted_model = fit_language_model(labelled.repartition(5), FAST_TRAINING)
    np.testing.assert_array_equal(refitted_model.embeddings, model.embeddings)


@pytest.mark.parametrize(
    "rows, language",
    [
        ([], "und"),
        ([(1, "a", "ka", "")], "ka"),
        ([(1, "a", "ka", ""), (2, "o", "ro", "")], "ka"),
    ],
)
def test_handles_empty_or_minimal_training_data(spark, rows, language):
    model = fit_language_model(create_documents_df(spark, rows), FAST_TRAINING)
    prediction, empty_prediction = evaluate_expression(
        spark, model.identify, "string", ["a", ""]
    )
    assert (prediction["language"], prediction["rejected"], empty_prediction) == (
        language,
        False,
        UNDETERMINED_RESULT,
    )
