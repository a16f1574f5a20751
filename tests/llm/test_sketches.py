"""Test bottom-k sketches against exact shingle sets."""

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from tests.builders import evaluate_expression, create_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS
from truestars.llm import sketches


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def plain_sketch(text):
    words = (text or "").encode().lower().split()
    shingles = {
        b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    }
    return sorted(xxh64_intdigest(shingle, 42) >> 1 for shingle in shingles)[:128]


def compare_pairs(spark, pairs):
    texts_df = create_df(spark, "a string, b string", pairs)
    a, b = col("a"), col("b")
    sketches_df = texts_df.withColumns(
        {"a": sketches.build_sketch(a), "b": sketches.build_sketch(b)}
    )
    metrics = (
        sketches.estimate_jaccard_similarity(a, b),
        sketches.estimate_containment(a, b),
        sketches.estimate_distinct_shingles(a),
    )
    return collect_rows(sketches_df.select(*metrics))


def test_sketches_keep_smallest_hashes_and_round_trip_through_hex(spark):
    def round_trip_sketch(text):
        return sketches.from_hex(sketches.to_hex(sketches.build_sketch(text)))

    texts = [*EDGE_CASE_TEXTS, make_numbered_words(0, 5000)]
    assert evaluate_expression(spark, round_trip_sketch, "string", texts) == list(
        map(plain_sketch, texts)
    )
    assert evaluate_expression(spark, round_trip_sketch, "string", []) == []


def test_estimates_are_exact_for_small_sets(spark):
    cases = {
        (make_numbered_words(0, 14), make_numbered_words(5, 24)): (0.25, 0.5, 10.0),
        ("Same  words", "same\nWORDS"): (1.0, 1.0, 1.0),
        (None, ""): (1.0, 1.0, 0.0),
        ("something", None): (0.0, 0.0, 1.0),
        ("tiny", make_numbered_words(0, 50_000)): (0.0, None, 1.0),
    }
    assert compare_pairs(spark, cases) == list(cases.values())


def test_estimates_are_approximately_unbiased_for_large_sets(spark):
    starts = range(0, 600_000, 10_000)
    pairs = [
        (make_numbered_words(n, n + 2004), make_numbered_words(n + 500, n + 4504))
        for n in starts
    ]
    means = [sum(values) / len(pairs) for values in zip(*compare_pairs(spark, pairs))]
    assert means == pytest.approx([1 / 3, 0.75, 2000], rel=0.04)


def test_merged_chunk_sketches_match_full_text_sketch(spark, as_if_large):
    rows = [("book", make_numbered_words(n, n + 104)) for n in range(0, 3000, 100)]
    chunks_df = create_df(
        spark, "_hash string, text string", [*rows, rows[0], (None, "one"), ("no", "")]
    )
    merged_df = sketches.merge_sketches(
        chunks_df.withColumn("sketch", sketches.build_sketch("text")), ["_hash"]
    )
    expected = [
        ("book", plain_sketch(make_numbered_words(0, 3004))),
        (None, plain_sketch("one")),
        ("no", []),
    ]
    assert_same_rows(merged_df, expected)
