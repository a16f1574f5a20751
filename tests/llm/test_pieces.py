"""Check encoding against SentencePiece and brute force, and verify encode/decode round trips."""

import os
import random
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.builders import evaluate_expression
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS
from truestars.llm.pieces import Segmenter, decode, encode, build_pretokenizer_pattern
from truestars.llm.queries import document_pieces
from truestars.llm.vocabulary import DEFAULT_MODEL, Vocabulary
from truestars.sources.tables import read_table

SCORES = {
    "": 0.0,
    " ": -2.1,
    "a": -1.3,
    "b": -2.7,
    "ab": -3.1,
    "ba": -4.9,
    " a": -2.2,
    "b a": -3.3,
}
UNIGRAM = Vocabulary(tuple(SCORES), tuple(SCORES.values()), unknown_id=0)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )


def test_sample_document_encoding_matches_sentencepiece(spark, sample_tables, library):
    rows = collect_rows(
        read_table(spark, sample_tables, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, ids := library.encode(text), len(ids), True) for doc_id, text in rows
    ]
    assert_same_rows(document_pieces(spark, sample_tables), expected)


def test_random_text_encoding_matches_sentencepiece(spark, vocabulary, library):
    rng = random.Random(0)
    fillers = [
        " ",
        "  ",
        " " * 19,
        "\n",
        "\r\n",
        "\t",
        ".",
        ",",
        "...",
        "aaa",
        "𒀀",
        "<s>",
    ]
    texts = [
        "".join(rng.choice(rng.choice([vocabulary.pieces, fillers])) for _ in range(12))
        for _ in range(2000)
    ]
    assert evaluate_expression(
        spark, lambda text: encode(text, vocabulary), "string", texts
    ) == (library.encode(texts))


def test_pretokenizer_splits_text_into_words(vocabulary):
    pretokens = [" One", ",", "  two", ".", "\n", "(three).", " "]
    assert (
        build_pretokenizer_pattern(vocabulary).findall("".join(pretokens)) == pretokens
    )


def test_edge_case_texts_round_trip(spark, vocabulary):
    def round_trip(text):
        return decode(encode(text, vocabulary), vocabulary)

    assert evaluate_expression(spark, round_trip, "string", EDGE_CASE_TEXTS) == [
        t or "" for t in EDGE_CASE_TEXTS
    ]
    assert evaluate_expression(spark, round_trip, "string", []) == []


def test_decode_handles_null_control_and_invalid_ids(spark, vocabulary):
    word_id = vocabulary.ids[" word"]
    invalid_byte_id = vocabulary.byte_ids[0xFF]
    id_sequences = [
        None,
        [],
        [1, word_id, 2],
        [word_id, None, -1, 10**6, 0, invalid_byte_id],
    ]
    decoded = evaluate_expression(
        spark, lambda ids: decode(ids, vocabulary), "array<int>", id_sequences
    )
    assert decoded == ["", "", "word", "word" + "�" * 5]


@settings(deadline=None)
@given(st.text("ab ", min_size=1, max_size=11))
def test_unigram_segmentation_maximizes_likelihood(text):
    def get_best_score(suffix):
        matches = [piece for piece in UNIGRAM.ids if suffix.startswith(piece)]
        return max(
            (SCORES[piece] + get_best_score(suffix[len(piece) :]) for piece in matches),
            default=0.0,
        )

    pieces = [UNIGRAM.pieces[piece_id] for piece_id in Segmenter(UNIGRAM).segment(text)]
    assert "".join(pieces) == text
    assert sum(map(SCORES.get, pieces)) == pytest.approx(get_best_score(text))


def test_encode_handles_cross_word_pieces_and_missing_byte_fallback(spark):
    no_prefix_vocabulary = replace(UNIGRAM, leading_space=False)
    (ids,) = evaluate_expression(
        spark, lambda text: encode(text, no_prefix_vocabulary), "string", ["b aéa"]
    )
    assert [no_prefix_vocabulary.pieces[piece_id] for piece_id in ids] == [
        "b a",
        "",
        "a",
    ]


def test_segmentation_ties_prefer_longer_trailing_pieces():
    tied_vocabulary = replace(
        UNIGRAM, pieces=("", "a", "aa"), scores=(0.0, -1.0, -2.0), unknown_id=0
    )
    assert [
        tied_vocabulary.pieces[piece_id]
        for piece_id in Segmenter(tied_vocabulary).segment("aaa")
    ] == ["a", "aa"]
