"""Tests for parsing and loading JSONL dumps and staging tables in the shared directory."""

from datetime import datetime
from types import SimpleNamespace

import pytest

from tests.builders import create_df, write_jsonl
from tests.compare import assert_same_rows, collect_rows
from truestars.insights.audit import profile_field_types
from truestars.jobs.intake import load_dump
from truestars.sources import files
from truestars.sources.dumps import (
    META_DUMP,
    REVIEW_DUMP,
    Dump,
    select_valid_rows,
    parse_lines,
    select_malformed_lines,
)
from truestars.sources.workspace import (
    unique_shared_path,
    get_shared_folder,
    stage,
    temporary_stages,
)

# Synthetic lines, deliberately malformed for these tests.
INVALID_OBJECT_LINES = [
    '{"user_id": "cut',
    '{"user_id": "u"} and more',
    '{"user_id": "u"}{"user_id": "v"}',
    '{"user_id": "u"}, {"user_id": "v"}',
    '{"user_id": "u"}, {}]}',
    '{"user_id": "u",}',
    "{'user_id': 'u'}",
    '{"rating": NaN}',
    '[{"user_id": "u"}]',
    "null",
    "5",
]


def parse(spark, schema, lines):
    return parse_lines(
        create_df(spark, "n int, raw_line string", enumerate(lines)), schema
    )


def test_every_line_is_loaded_skipped_or_quarantined(spark):
    valid_lines = [
        "{}",
        ' {"extra": {"a": 1, "a": 2, "A": 3}} \r',
        '{"rating": {"a": 1, "a": 2}}',
    ]
    parsed_df = parse(
        spark, REVIEW_DUMP, [*valid_lines, "", " \t", *INVALID_OBJECT_LINES]
    )
    assert_same_rows(select_valid_rows(parsed_df).select("n"), [(0,), (1,), (2,)])
    assert_same_rows(
        select_malformed_lines(parsed_df, []), list(zip(INVALID_OBJECT_LINES))
    )


@pytest.mark.parametrize(
    "schema, field, cases",
    [
        (
            REVIEW_DUMP,
            "text",
            {r'"a\né"': "a\né", "5": None, '{"a": 1}': None, "null": None},
        ),
        (
            REVIEW_DUMP,
            "rating",
            {"5": 5.0, "4.5": 4.5, '" 4 "': 4.0, '"NaN"': None, "true": None},
        ),
        (
            REVIEW_DUMP,
            "helpful_vote",
            {"-2": -2, '"many"': None, "1.5": None, "9" * 20: None},
        ),
        (
            REVIEW_DUMP,
            "helpful_vote",
            {'"-03"': -3, '"7"': 7, '"+7"': None, '" 7"': None},
        ),
        (
            REVIEW_DUMP,
            "verified_purchase",
            {"false": False, '"true"': None, "1": None, "[]": None},
        ),
        (
            REVIEW_DUMP,
            "images",
            {'["a", null]': ["a", None], "[]": [], '"a"': None, "[1]": None},
        ),
        (
            REVIEW_DUMP,
            "timestamp",
            {
                "1000": datetime(1970, 1, 1, 0, 0, 1),
                '"2024-05-31"': datetime(2024, 5, 31),
            }
            | dict.fromkeys(["-1", '"1000"', "1000.5", '"2023-02-30"']),
        ),
        (
            META_DUMP,
            "price",
            {"19.99": 19.99, "1e2": 100.0, '"$1"': None, "1e999": None},
        ),
        (
            META_DUMP,
            "rating_number",
            {"7": 7, '"007"': 7, '"1,204"': None, '"-1"': None},
        ),
        (
            META_DUMP.with_opaque_images(),
            "images",
            {'[{"url": "a"}, "b"]': ['{"url":"a"}', "b"]},
        ),
    ],
)
def test_invalid_value_nulls_only_its_own_field(spark, schema, field, cases):
    lines = [
        f'{{"{field}": {value}, "{field.upper()}": 1, "parent_asin": "P"}}'
        for value in cases
    ]
    valid_df = select_valid_rows(parse(spark, schema, lines)).select(
        "n", schema.renames[field], "parent_asin"
    )
    assert_same_rows(
        valid_df, [(n, value, "P") for n, value in enumerate(cases.values())]
    )


def test_duplicate_json_key_uses_last_value(spark):
    line = r'{"text": 1, "a\"\\": {"x": 1, "x": 2}, "": "5", "text": "last"}'
    assert collect_rows(parse(spark, REVIEW_DUMP, [line]).select("review_text")) == [
        ("last",)
    ]
    lines_df = create_df(
        spark, "dump string, raw_line string", [("d", line), ("d", "{}"), ("d", "[]")]
    )
    assert_same_rows(
        profile_field_types(lines_df, ["dump"]).drop("dump"),
        [
            ("text", "string", 1, 0.5),
            ('a"\\', "object", 1, 0.5),
            ("", "string", 1, 0.5),
        ],
    )


def test_extra_fields_are_preserved_verbatim(spark):
    nested_json = r'{"x":[1e999,0.10000000000000000001,"1|",null],"x":"|\"\\"}'
    line = rf'{{"z": 1, "Text": "5", "title": "t", "a\"": {nested_json}, "": null, "z": false, "é": -0}}'
    valid_df = select_valid_rows(
        parse(spark, REVIEW_DUMP.with_every_field(), [line, '{"text": 1}'])
    )
    extra_json = rf'{{"":null,"Text":"5","a\"":{nested_json},"z":false,"é":-0}}'
    assert_same_rows(
        valid_df.select("title", "extra_names", "extra_json"),
        [("t", ["", "Text", 'a"', "z", "é"], extra_json), (None, [], "{}")],
    )


def test_distinguishes_image_objects_from_json_like_strings(spark):
    schema = REVIEW_DUMP.with_opaque_images(flagged=True)
    valid_df = select_valid_rows(
        parse(spark, schema, ['{"images": [{"a": null}, "{}", null]}', "{}"])
    )
    assert_same_rows(
        valid_df.select("images_link", "image_is_object"),
        [(['{"a":null}', "{}", None], [True, False, False]), (None, None)],
    )


def test_load_dump_records_file_name_and_line_number(spark, tmp_path):
    write_jsonl(
        tmp_path / "in" / "a b+é.jsonl.gz",
        [{"text": "one"}, "", "oops", '{\r"text": "four"}'],
    )
    write_jsonl(tmp_path / "in" / "b.jsonl.gz", ["[]", {"text": "two"}])
    loaded_df = load_dump(
        spark, str(tmp_path / "in"), REVIEW_DUMP, str(tmp_path / "out")
    )
    assert_same_rows(
        loaded_df.select("file_name", "line_no", "review_text"),
        [
            ("a b+é.jsonl.gz", 1, "one"),
            ("a b+é.jsonl.gz", 4, "four"),
            ("b.jsonl.gz", 2, "two"),
        ],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "quarantine")),
        [("a b+é.jsonl.gz", 3, "oops"), ("b.jsonl.gz", 1, "[]")],
    )


def test_sequence_numbers_are_contiguous_across_splits(
    spark, tmp_path, configure, as_if_large, monkeypatch
):
    monkeypatch.setattr("truestars.sources.dumps._RUN_LINES", 50)
    configure("spark.sql.files.maxPartitionBytes", "2000")
    seq_ranges = {
        "a.jsonl.gz": range(1, 11),
        "b.jsonl": range(11, 601),
        "c.jsonl.gz": range(601, 701),
    }
    for name, seq_range in seq_ranges.items():
        write_jsonl(
            tmp_path / name,
            [line for n in seq_range for line in ("", {"helpful_vote": n})],
        )
    dump = Dump(spark, str(tmp_path), REVIEW_DUMP)
    assert_same_rows(
        dump.rows().select("file_name", "line_no", "helpful_votes", "review_seq"),
        [
            (name, 2 * i, n, n)
            for name, seq_range in seq_ranges.items()
            for i, n in enumerate(seq_range, 1)
        ],
    )


def test_shared_paths_are_unique_and_under_checkpoint_dir(spark):
    assert unique_shared_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert unique_shared_path(spark, "work") != unique_shared_path(spark, "work")


def test_temporary_stages_removes_only_tables_staged_inside_block(spark):
    outer_df = stage(spark.range(1))
    with temporary_stages(spark):
        (temp_file,) = stage(spark.range(1).coalesce(1)).inputFiles()
        assert files.is_file(spark, temp_file)
    assert not files.is_file(spark, temp_file)
    assert outer_df.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
