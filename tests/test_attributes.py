"""Test JSON flattening against a recursive Python reference. All documents are synthetic."""

import json
import math
import random

import pyarrow.parquet as pq

from tests.builders import create_df, write_jsonl
from tests.compare import assert_same_rows
from truestars import cli
from truestars.operators.attributes import flatten_json
from truestars.plans.listings import dump_attributes
from truestars.sources.dumps import META_DUMP, REVIEW_DUMP

JSON_TYPES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def iter_json_leaves(value, path=""):
    children = value.items() if isinstance(value, dict) else ()
    children = list(enumerate(value) if isinstance(value, list) else children)
    for key, child in children:
        yield from iter_json_leaves(
            child, f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}"
        )
    if path and not children:
        json_type = JSON_TYPES.get(type(value), "number")
        text = {"string": value, "boolean": json.dumps(value)}.get(json_type)
        yield path, json_type, text, (
            float(value) if json_type == "number" and math.isfinite(value) else None
        )


def try_parse_json(text):
    try:
        return json.loads(text or "", parse_constant=int)
    except ValueError:
        return None


def random_json_value(rng, depth):
    if not depth or rng.random() < 0.2:
        return rng.choice(
            [None, True, False, "5", 5, -0.1, 1e300, 10**40, "", 'é"\n😀', [], {}]
        )
    children = [random_json_value(rng, depth - 1) for _ in range(rng.randint(1, 2))]
    keys = rng.sample(
        ["", "0", "Color", "color", "a/b", "~1", "a.b", "$", "😀", '"'], 2
    )
    return rng.choice([children, dict(zip(keys, children))])


def test_flatten_json_returns_pointer_type_and_value_at_any_depth(spark):
    rng = random.Random(4)
    texts = [json.dumps(random_json_value(rng, depth % 9)) for depth in range(120)]
    texts += ['{"a": {"b": 1, "b": {"c": 2}}, "a": {"b": [0], "B": 3, "b": 1e999}}']
    texts += [
        '{"deep":' + "[" * 40 + "1" + "]" * 40 + "}",
        None,
        "",
        "{}",
        "7",
        '{"cut": ',
    ]
    flattened_df = flatten_json(
        create_df(spark, "value int, doc string", enumerate(texts)), "doc"
    )
    expected = [
        (n, *leaf)
        for n, text in enumerate(texts)
        for leaf in iter_json_leaves(try_parse_json(text))
    ]
    assert_same_rows(flattened_df, expected)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_dump_attributes_flattens_undeclared_fields(spark, tables_of_two_sizes):
    expected = []
    for name, schema in (("review_lines", REVIEW_DUMP), ("meta_lines", META_DUMP)):
        declared_fields = schema.with_every_field().fields
        for line in pq.read_table(f"{tables_of_two_sizes}/{name}.parquet").to_pylist():
            if isinstance(record := try_parse_json(line["raw_line"]), dict):
                product = record.get("parent_asin")
                lineage = (
                    name,
                    line["line_seq"],
                    product if isinstance(product, str) else None,
                )
                extra_fields = {
                    key: value
                    for key, value in record.items()
                    if key not in declared_fields
                }
                expected += [
                    (*lineage, *leaf) for leaf in iter_json_leaves(extra_fields)
                ]
    assert_same_rows(dump_attributes(spark, tables_of_two_sizes), expected)


def test_cli_flattens_attributes_of_loaded_table(spark, tmp_path, output):
    listing = {"parent_asin": "A", "store": "x", "details": {"Box": {"width": 3}}}
    dump_path = write_jsonl(tmp_path / "meta.jsonl", ["", listing])
    assert cli.main(["load", "meta", f"--input={dump_path}", f"--output={output}"]) == 0
    assert (
        cli.main(["attributes", f"--input={output}/table", f"--output={output}"]) == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/attributes"),
        [("meta.jsonl", 2, "A", "/details/Box/width", "number", None, 3.0)],
    )
