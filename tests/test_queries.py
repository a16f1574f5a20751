"""Tests for named queries, which must match their reference SQL and use scalable query plans."""

import re
from pathlib import Path

import pytest
from truestars.plans.index import named_queries
from truestars.plans.statements import SQL_FOLDER, statement

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if (SQL_FOLDER / f"{name}.sql").is_file()]

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|Window .*\n.*\n.*SinglePartition"
)


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE)) == QUERIES.keys()
