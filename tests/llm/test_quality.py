"""Tests for importance resampling, including evaluation on held-out labels."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit
from xxhash import xxh64_intdigest

from tests.builders import create_df
from tests.compare import assert_same_rows, get_query_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_low_quality_text,
    generate_prose,
)
from truestars.llm.quality import EMPTY_LOG_WEIGHT, resample
from truestars.llm.queries import document_quality
from truestars.sources.tables import read_table

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def docs(spark):
    """Return 1,000 documents, of which every fifth is low quality."""
    return create_documents_df(
        spark,
        [
            generate_prose(n, 30 + n % 200) if n % 5 else generate_low_quality_text(n)
            for n in range(1000)
        ],
    )


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [(None, 1), (301, None), (302, 0), (302, 1), (5000, 0), (1, 1)]
    return create_df(
        spark, LABEL_SCHEMA, [(n, int(n % 5 > 0)) for n in range(300)] + edge_cases
    )


def test_predicts_held_out_labels(spark, sample_tables):
    docs, labels = (
        read_table(spark, sample_tables, name) for name in ("documents", "labels")
    )
    is_train = F.hash("doc_id") > 0
    verdicts_df = resample(docs, labels.where(is_train)).verdicts()
    held_out_df = verdicts_df.join(labels.where(~is_train), "doc_id")
    keep_rates = dict(
        collect_rows(held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


def reference_hash_buckets(text):
    def mix_hash(state, value):
        return ((state ^ state >> 29) + value) * 0x9E3779B97F4A7C15 % 2**64

    def get_char_class(byte):
        character = "a" if byte > 127 else chr(byte)
        char_classes = {
            "a": character.islower(),
            "A": character.isupper(),
            "0": character.isdigit(),
        }
        return ord(
            next((name for name, matches in char_classes.items() if matches), character)
        )

    buckets, prev_word, prev_hashes = [], None, (0, 0)
    for word in (text or "").encode().split():
        hashes = xxh64_intdigest(word, 42), mix_hash(
            get_char_class(word[0]) << 8, get_char_class(word[-1])
        )
        hashes = (1, 1) if word == prev_word else hashes
        buckets += [
            value >> 50 for value in (hashes[0], *map(mix_hash, prev_hashes, hashes))
        ]
        prev_word, prev_hashes = word, hashes
    return buckets


def reference_gumbel_noise(doc_id, text):
    digest = 42
    for part in (bytes(4), doc_id.to_bytes(8, "little", signed=True), text.encode()):
        digest = xxh64_intdigest(part, digest)
    return -math.log(-math.log(((digest >> 12) + 0.5) / 2**52))


def test_weights_and_sampling_match_python_reference(spark, sample_tables):
    docs, labels = (
        read_table(spark, sample_tables, name) for name in ("documents", "labels")
    )
    texts = dict(collect_rows(docs.select("doc_id", "text")))
    buckets = {doc_id: reference_hash_buckets(text) for doc_id, text in texts.items()}
    target_rows = collect_rows(
        labels.where("quality = 1 AND pmod(hash(0, doc_id), 3) > 0").select("doc_id")
    )
    raw_counts = Counter(
        bucket for doc_buckets in buckets.values() for bucket in doc_buckets
    )
    target_counts = Counter(
        bucket for (doc_id,) in target_rows for bucket in buckets[doc_id]
    )
    num_buckets = 1 << 14
    raw_total = raw_counts.total()
    target_total = target_counts.total()

    def log_ratio(bucket):
        raw_prob = (raw_counts[bucket] + 1) / (raw_total + num_buckets)
        return math.log(
            (target_counts[bucket] + num_buckets * raw_prob)
            / (target_total + num_buckets)
            / raw_prob
        )

    def log_weight(doc_buckets):
        return (
            sum(map(log_ratio, doc_buckets)) * 128 / (len(doc_buckets) / 3)
            if doc_buckets
            else EMPTY_LOG_WEIGHT
        )

    weights = {
        doc_id: log_weight(doc_buckets) for doc_id, doc_buckets in buckets.items()
    }
    sample_keys = {
        i: weights[i] + reference_gumbel_noise(i, text) for i, text in texts.items()
    }
    actual = collect_rows(document_quality(spark, sample_tables))
    sampled_ids = sorted(sample_keys, key=sample_keys.get, reverse=True)[
        : sum(is_kept for *_, is_kept in actual)
    ]
    assert_same_rows(
        actual, [(i, weights[i], sample_keys[i], i in sampled_ids) for i in texts]
    )


def test_filters_low_quality_documents_without_shuffling_text(docs, labels):
    docs = docs.withColumns(dict.fromkeys(["good", "noise", "log_weight"], lit("mine")))
    sampled_df = resample(docs, labels, max_labels=200).kept(docs)
    assert_same_rows(sampled_df, docs.where("doc_id % 5 > 0"))
    assert "Exchange" not in get_query_plan(sampled_df)


def test_samples_exact_top_k_by_gumbel_key(docs, labels):
    sample = resample(docs, labels, keep=123)
    verdicts_pdf = (
        sample.verdicts().toPandas().sort_values("sample_key", ascending=False)
    )
    assert verdicts_pdf.kept.tolist() == [True] * 123 + [False] * 877
    noise = verdicts_pdf.sample_key - verdicts_pdf.log_weight
    assert (noise.mean(), noise.std()) == pytest.approx(
        (np.euler_gamma, np.pi / 6**0.5), abs=0.12
    )
    sampled_df = sample.kept(docs.repartition(3)).select("doc_id")
    assert_same_rows(sampled_df, list(zip(verdicts_pdf.doc_id[:123].tolist())))


def test_drops_only_blank_texts_without_labels(spark):
    docs = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, *[(None, "twice", None, None)] * 2]
    )
    sampled_df = resample(docs, create_df(spark, LABEL_SCHEMA, [])).kept(docs)
    assert_same_rows(sampled_df, docs.where("doc_id IS NULL OR doc_id > 2"))


def test_empty_input_returns_empty_sample(docs, labels):
    assert resample(docs.limit(0), labels).verdicts().collect() == []
