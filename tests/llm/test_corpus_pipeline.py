"""Test the output of each pipeline stage and resuming an interrupted run."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.builders import create_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    create_documents_df,
    generate_low_quality_text,
    generate_prose,
)
from truestars.llm.pieces import decode
from truestars.sources import files
from truestars.sources.tables import write_table
from truestars.sources.workspace import stage

CLEAN_DOCS = [
    (n, generate_prose(n, 90, lang), lang, "abc"[n % 3])
    for n, lang in enumerate(["ka", "ro"] * 60)
]
CLEAN_EDGE_CASE_DOCS = [
    (None, generate_prose(500), None, None),
    (501, generate_prose(501, 20_000), "ka", "a"),
]
LOW_QUALITY_DOCS = [
    (n, generate_low_quality_text(n), "ka", "a") for n in range(200, 230)
]
LOW_QUALITY_DOCS += [(230, None, "ka", "a"), (231, "", "", "")]
NUMERIC_ONLY_DOCS = [
    (n, " ".join(map(str, range(n, n + 90))), "ka", "a") for n in (300, 301)
]
DUPLICATE_DOCS = [(n, CLEAN_DOCS[7][1], "ro", "b") for n in range(400, 420)] + [
    CLEAN_DOCS[8]
]


def write_tables(spark, tables_dir, rows, labels):
    conflicting_columns = dict.fromkeys(["kept", "_row", "piece_ids", "coded"], lit(1))
    docs = create_documents_df(spark, rows).withColumns(conflicting_columns)
    write_table(docs, f"{tables_dir}/documents.parquet")
    write_table(
        create_df(spark, "doc_id long, quality int", labels),
        f"{tables_dir}/labels.parquet",
    )
    return docs


def test_stages_filter_mix_encode_and_resume(spark, tmp_path, vocabulary, monkeypatch):
    labels = [(row[0], 1) for row in CLEAN_DOCS[:80] + NUMERIC_ONLY_DOCS] + [
        (row[0], 0) for row in LOW_QUALITY_DOCS[:15]
    ]
    docs = write_tables(
        spark,
        tmp_path,
        CLEAN_DOCS
        + CLEAN_EDGE_CASE_DOCS
        + LOW_QUALITY_DOCS
        + NUMERIC_ONLY_DOCS
        + DUPLICATE_DOCS,
        labels,
    )
    output = tmp_path / "out"

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corpus_pipeline, "mixed_documents", interrupt)
        corpus_pipeline.run(spark, str(tmp_path), str(output))
    files_before_resume = set(output.rglob("*.parquet"))
    encoded_df = corpus_pipeline.run(spark, str(tmp_path), str(output))
    assert files_before_resume < set(output.rglob("*.parquet"))

    *stage_names, _ = dict(corpus_pipeline.STAGES)
    stage_outputs = {
        name: spark.read.parquet(str(output / name)) for name in stage_names
    }
    assert all(df.columns == docs.columns for df in stage_outputs.values())
    retained_docs = CLEAN_DOCS + CLEAN_EDGE_CASE_DOCS
    expected = {
        "quality": retained_docs + DUPLICATE_DOCS + NUMERIC_ONLY_DOCS,
        "language": retained_docs + DUPLICATE_DOCS,
        "near_duplicates": retained_docs,
    }
    for name, rows in expected.items():
        assert_same_rows(
            stage_outputs[name].select("doc_id"), [row[:1] for row in rows]
        )
    repeat_counts = Counter(
        collect_rows(stage_outputs["mix"].select("doc_id", "text", "lang", "source"))
    )
    assert (
        repeat_counts.keys() <= set(retained_docs) and max(repeat_counts.values()) == 3
    )
    decoded_df = encoded_df.select("doc_id", decode("piece_ids", vocabulary))
    assert_same_rows(decoded_df, stage_outputs["mix"].select("doc_id", "text"))
    assert collect_rows(encoded_df.select("round_trip").distinct()) == [(True,)]


def test_stages_rerun_only_when_input_changes(spark, tmp_path, monkeypatch, capsys):
    staging_files = []

    def passthrough_stage(spark, docs, sf_dir):
        staged_df = stage(docs)
        staging_files.append(staged_df.inputFiles()[0])
        return staged_df

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", passthrough_stage), ("second", passthrough_stage)],
    )
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda _: spark)
    for rows, expected_stage_runs in (
        (CLEAN_DOCS[:3], 2),
        (None, 2),
        (CLEAN_DOCS[:5], 4),
    ):
        if rows:
            write_tables(spark, tmp_path, rows, [])
        corpus_pipeline.main([str(tmp_path), str(tmp_path / "out")])
        assert len(staging_files) == expected_stage_runs
    assert capsys.readouterr().out == "first 3\nsecond 3\n" * 2 + "first 5\nsecond 5\n"
    assert not any(files.is_file(spark, path) for path in staging_files)


def test_setting_change_reruns_affected_and_downstream_stages(
    spark, tmp_path, vocabulary, monkeypatch
):
    executed_stages = []
    stage_names = list(dict(corpus_pipeline.STAGES))

    def make_spy_stage(name):
        return lambda spark, docs, sf_dir: executed_stages.append(name) or docs

    def run_pipeline():
        executed_stages.clear()
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        return executed_stages

    write_tables(spark, tmp_path, CLEAN_DOCS[:3], [])
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, make_spy_stage(name)) for name in stage_names],
    )
    assert run_pipeline() == stage_names and run_pipeline() == []
    monkeypatch.setattr(
        corpus_pipeline, "MIX_RECIPE", replace(corpus_pipeline.MIX_RECIPE, seed=1)
    )
    assert run_pipeline() == ["mix", "pieces"]
    modified_vocabulary = replace(
        vocabulary, pieces=(*vocabulary.pieces[:-1], "another")
    )
    monkeypatch.setattr(corpus_pipeline.Vocabulary, "load", lambda: modified_vocabulary)
    assert run_pipeline() == ["pieces"]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
