"""Check lattice sums against brute-force segmentation and word-count scores against reference SQL."""

import math
import zlib
from dataclasses import replace
from importlib.resources import files

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows, get_query_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from truestars.llm import lattice
from truestars.llm.lattice import LatticeBuilder
from truestars.llm.likelihood import score_documents, vocabulary_log_probs
from truestars.llm.queries import document_likelihoods
from truestars.llm.vocabulary import Vocabulary
from truestars.sources.workspace import stage

SCORES = {
    " ": -2.1,
    "a": -1.3,
    "b": -2.7,
    "ab": -3.1,
    "ba": -4.9,
    " a": -2.2,
    "aba": -3.5,
}
SMALL_VOCABULARY = Vocabulary(
    (*SCORES, *[""] * 257), (*SCORES.values(), *[0.0] * 257), 263, tuple(range(7, 263))
)
PRIOR = np.exp(vocabulary_log_probs(SMALL_VOCABULARY))


def enumerate_segmentations(text):
    if not text:
        return [[]]
    matches = [
        ([i], len(piece))
        for piece, i in SMALL_VOCABULARY.ids.items()
        if text.startswith(piece)
    ]
    matches = matches or [(SMALL_VOCABULARY.spell(text[0]), 1)]
    return [
        ids + suffix_ids
        for ids, length in matches
        for suffix_ids in enumerate_segmentations(text[length:])
    ]


def marginal_likelihood(text, probabilities):
    return sum(probabilities[ids].prod() for ids in enumerate_segmentations(text))


def expected_uses(words, probabilities):
    piece_counts = np.zeros(len(probabilities))
    for word in words:
        for ids in enumerate_segmentations(f" {word}"):
            np.add.at(
                piece_counts,
                ids,
                probabilities[ids].prod()
                / marginal_likelihood(f" {word}", probabilities),
            )
    return piece_counts


def test_forward_backward_matches_brute_force():
    words = ["a", "abababa", "bé😀ab", "é", "bb"]
    lattice = LatticeBuilder(SMALL_VOCABULARY).build(pa.array(words))
    marginals = np.exp(lattice.log_marginals(np.log(PRIOR)))
    np.testing.assert_allclose(
        marginals, [marginal_likelihood(f" {word}", PRIOR) for word in words]
    )
    piece_counts = lattice.expected_uses(np.log(PRIOR), np.array([1, 3, 1, 1, 1]))
    np.testing.assert_allclose(
        piece_counts, expected_uses([*words, "abababa", "abababa"], PRIOR)
    )


@pytest.mark.parametrize("shipped_words", [0, 2, 1000])
def test_scores_full_texts_using_only_training_counts(
    spark, as_if_large, shipped_words
):
    texts = ["ab AB\taba", "ab b", None, "ab b", "bab é ab", ""]
    doc_ids = [0, 1, 2, 1, 9, None]
    docs = create_documents_df(
        spark, [(doc_id, text, None, None) for doc_id, text in zip(doc_ids, texts)]
    )
    docs = docs.withColumns(dict.fromkeys(["word", "row", "score"], lit(0)))
    piece_counts = (
        expected_uses("ab ab aba ab b ab b".split(), PRIOR) + len(PRIOR) * PRIOR
    )
    piece_counts[-1] += 4
    train_counts = {"ab": 4, "aba": 1, "b": 2, "": 4}

    def build_expected_row(doc_id, text):
        words = (text or "").lower().split()
        counts = [train_counts.get(token, 0) for token in [*words, ""]]
        base_score = sum(math.log10((count + 0.5) / (11 + 0.5 * 5)) for count in counts)
        normalized = "".join(f" {word}" for word in words)
        scores = [
            math.log10(marginal_likelihood(normalized, p) * p[-1])
            for p in (piece_counts / piece_counts.sum(), PRIOR)
        ]
        n_known = sum(count > 0 for count in counts)
        return (
            doc_id,
            doc_id in (9, None),
            len(counts),
            n_known,
            11,
            base_score,
            *scores,
        )

    scored_df = score_documents(
        docs, SMALL_VOCABULARY, col("doc_id") < 5, 1, shipped_words
    )
    assert_same_rows(scored_df, list(map(build_expected_row, doc_ids, texts)))


def test_skewed_long_word_is_salted_without_double_counting(spark, as_if_large):
    scored_df = score_documents(
        create_documents_df(spark, ["a " + "b" * 100] * 90),
        SMALL_VOCABULARY,
        lit(True),
        0,
    )
    expected = math.log10(marginal_likelihood(" a " + "b" * 100, PRIOR) * PRIOR[-1])
    assert_same_rows(scored_df.select("n_known", "score"), [(3, expected)] * 90)
    assert "_salt" in get_query_plan(scored_df)


def test_ignores_pieces_that_cross_word_boundaries():
    cross_word_vocabulary = replace(
        SMALL_VOCABULARY, pieces=(*SMALL_VOCABULARY.pieces[:-1], "b a")
    )
    log_marginals = (
        LatticeBuilder(cross_word_vocabulary)
        .build(pa.array(["b", "a"]))
        .log_marginals(np.log(PRIOR))
    )
    np.testing.assert_allclose(
        np.exp(log_marginals),
        [marginal_likelihood(" b", PRIOR), marginal_likelihood(" a", PRIOR)],
    )


def test_edge_case_texts_use_vocabulary_scores_without_training_data(spark, vocabulary):
    docs = create_documents_df(spark, EDGE_CASE_TEXTS)
    rows = score_documents(docs, vocabulary, lit(False)).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS)
    for row in rows:
        assert (
            -math.inf < row.score == pytest.approx(row.vocabulary_score)
            and row.score < 0
        )
        assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)
    assert score_documents(docs.limit(0), vocabulary, lit(True)).collect() == []


def test_sample_scores_match_sql_and_training_improves_held_out_likelihood(
    spark, sample_tables
):
    scored_df = stage(document_likelihoods(spark, sample_tables))
    with duckdb.connect() as db:
        db.create_function("crc32", lambda text: zlib.crc32(text.encode()), [str], int)
        db.execute(f"CREATE VIEW documents AS FROM '{sample_tables}/documents.parquet'")
        expected = db.sql(
            (files("truestars.llm") / "word_count_scores.sql").read_text()
        )
        assert_same_rows(scored_df.select(expected.columns), expected.fetchall())
    held_out_totals_df = scored_df.filter("held_out").agg(
        F.sum("score"), F.sum("vocabulary_score")
    )
    ((adapted_score, vocabulary_score),) = collect_rows(held_out_totals_df)
    assert 0 > adapted_score > 0.8 * vocabulary_score


@pytest.mark.parametrize("window", [1, 7, 500])
def test_windowed_lattice_matches_full_lattice_for_long_word(
    vocabulary, monkeypatch, window
):
    word = pa.array(["internationalization𒀀" * 40 + "a" * 300 + "=" * 99])
    builder = lattice.LatticeBuilder(vocabulary)
    log_probs = vocabulary_log_probs(vocabulary)
    full_lattice = builder.build(word)
    monkeypatch.setattr(lattice, "WINDOW_CHARS", window)
    windowed_lattice = builder.build(word)
    counts = np.array([3])
    assert isinstance(windowed_lattice, lattice.WindowedLattice)
    assert windowed_lattice.log_marginals(log_probs) == pytest.approx(
        full_lattice.log_marginals(log_probs)
    )
    np.testing.assert_allclose(
        windowed_lattice.expected_uses(log_probs, counts),
        full_lattice.expected_uses(log_probs, counts),
        atol=1e-6,
    )
