"""Test the backtracking BPE encoder against naive merging and the `tokenizers` library."""

import hashlib
import json
import os
import random
import time
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import rand
from tokenizers import Tokenizer

from tests.builders import evaluate_expression, create_df
from tests.compare import assert_same_rows, get_query_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS
from truestars.llm import byte_pairs
from truestars.llm.backtracking import BacktrackingEncoder, MergeTable
from truestars.llm.queries import document_tokens

# Synthetic texts covering special tokens, case folding, Unicode composition and unusual whitespace.
EDGE_CASE_TOKENIZER_TEXTS = [
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "ΟΔΟΣ İstanbul İ. ǅ ẞ é ́e Å Å 한국어 가",
    "it's IT'S we'll ''s '''  'd",
    "a \xa0 b   c　\n\nd \x85 e​ f᠎ g   ",
    "\n\n  lead and trail \t\n",
    'x</w> </w>y 1234567 ½² a1b22/c=(d)"e" it\'s9 é/ж0',
    "a" * 999 + " " + "ab" * 777 + "!?" * 333,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def models(request):
    path = str(Path(os.environ["TOKENIZER_DIR"], request.param))
    model = byte_pairs.BytePairModel.load(path)
    return model, byte_pairs.TextEncoder(model), Tokenizer.from_file(path)


def library_round_trip(hf_tokenizer, text):
    ids = hf_tokenizer.encode(text or "", add_special_tokens=False).ids
    return {"ids": ids, "text": hf_tokenizer.decode(ids, skip_special_tokens=False)}


def reference_bpe_merge(word, merges):
    tokens = list(word)
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(tokens)) if p in merges
    ]:
        pos = min(candidates)[1]
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(40))
def test_backtracking_matches_rank_order_merging(seed):
    rng = random.Random(seed)
    tokens, merges = list("abc"), []
    while len(merges) < 25:
        left, right = rng.choices(tokens, [4.0 ** -len(token) for token in tokens], k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    merge_table = MergeTable("abc", merges)
    encoder = BacktrackingEncoder(merge_table)
    for length in range(60):
        word = "".join(rng.choices("abc", [6, 3, 1], k=length))
        assert [
            merge_table.tokens[t] for t in encoder.encode(word)
        ] == reference_bpe_merge(word, merges)


def test_round_trip_matches_hf_tokenizer_on_edge_cases(spark, models):
    model, _, hf_tokenizer = models
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TOKENIZER_TEXTS, *EDGE_CASE_TOKENIZER_TEXTS]
    actual = evaluate_expression(
        spark, lambda text: byte_pairs.round_trip(text, model), "string", texts
    )
    assert actual == [library_round_trip(hf_tokenizer, text) for text in texts]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text(" \n\xa0 a'sAÉ́!7<|>"), min_size=1, max_size=4))
def test_round_trip_matches_hf_tokenizer_on_arbitrary_text(models, texts):
    model, encoder, hf_tokenizer = models
    ids = encoder.encode(pa.array(texts))
    actual = [
        {"ids": i, "text": t}
        for i, t in zip(ids.to_pylist(), model.texts(ids).to_pylist())
    ]
    assert actual == [library_round_trip(hf_tokenizer, text) for text in texts]


def test_encoding_matches_hf_tokenizer_on_common_letters(models):
    _, encoder, hf_tokenizer = models
    rng = random.Random(0)
    letters = list(filter(str.isalpha, map(chr, range(0x530))))
    text = " ".join(
        f"{rng.choice(letters)}{c}{rng.choice(letters)}." for c in letters * 9
    )
    assert (
        encoder.encode(pa.array([text]))[0].as_py()
        == library_round_trip(hf_tokenizer, text)["ids"]
    )


def test_encoding_matches_hf_tokenizer_at_split_boundaries(models):
    _, encoder, hf_tokenizer = models
    templates = ["a{0}.", " {0}1", "'{0}s", "{0}{0}!"]
    texts = [
        template.format(chr(code_point))
        for code_point in range(0x3100)
        for template in templates
    ]
    expected = [
        hf_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_decoding_skips_null_and_unknown_ids(spark, models):
    model, _, hf_tokenizer = models
    id_lists = [None, [], [None, 320, 10**6, -1, 127], [158, 49406, 50256]]
    decoded = evaluate_expression(
        spark, lambda ids: byte_pairs.decode(ids, model), "array<int>", id_lists
    )
    known_id_lists = [[], [], [320, 127], id_lists[-1]]
    assert decoded == [
        hf_tokenizer.decode(ids, skip_special_tokens=False) for ids in known_id_lists
    ]


def test_long_word_encodes_in_linear_time(models):
    _, encoder, hf_tokenizer = models

    def time_encoding(length):
        word = "".join(random.Random(length).choices("aet", k=length))
        start = time.process_time()
        ids = encoder.encode(pa.array([word]))
        elapsed = time.process_time() - start
        assert ids.to_pylist() == [
            hf_tokenizer.encode(word, add_special_tokens=False).ids
        ]
        return elapsed

    assert time_encoding(400_000) < 40 * time_encoding(40_000)


def test_encoding_preserves_other_columns_without_shuffle(spark, models):
    model, _, hf_tokenizer = models
    docs = create_df(
        spark, "ids int, text string, coded int", [(1, "so it goes", 2)] * 2
    )
    encoded_df = docs.select("*", byte_pairs.encode("text", model))
    ids = tuple(library_round_trip(hf_tokenizer, "so it goes")["ids"])
    assert collect_rows(encoded_df) == [(1, "so it goes", 2, ids)] * 2
    assert "Exchange" not in get_query_plan(encoded_df)
    assert (
        docs.filter(rand() > 2).select(byte_pairs.round_trip("text", model)).isEmpty()
    )


def test_rejects_unsupported_tokenizer_config():
    path = Path(os.environ["TOKENIZER_DIR"], byte_pairs.DEFAULT_MODEL)
    config = json.loads(path.read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        byte_pairs.BytePairModel(json.dumps(config))
    config["model"]["dropout"] = None
    config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] = r"\S+"
    with pytest.raises(ValueError, match="word pattern"):
        byte_pairs.BytePairModel(json.dumps(config))


def test_sample_document_digests_match_hf_tokenizer(spark, sample_tables):
    hf_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], byte_pairs.DEFAULT_MODEL))
    )

    def build_expected_row(doc):
        ids, text = library_round_trip(hf_tokenizer, doc["text"]).values()
        hash_inputs = (" ".join(map(str, ids)), text)
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs),
        )

    docs = pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()
    assert_same_rows(
        document_tokens(spark, sample_tables), list(map(build_expected_row, docs))
    )
