"""Compare DataFrames with each other and with DuckDB, ignoring row order and rounding error."""

import io
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, converting timestamps to naive UTC datetimes."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [_normalize_value(row) for row in zip(*columns)]


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def run_sql(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Query the Parquet tables in `tables_dir` with DuckDB and return column names and rows."""
    with duckdb.connect() as conn:
        for table_path in Path(tables_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{source}'")
        result = conn.execute(sql)
        return [column[0] for column in result.description], list(
            map(_normalize_value, result.fetchall())
        )


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    expected_columns, expected_rows = run_sql(sql, tables_dir)
    assert df.columns == expected_columns
    assert_same_rows(df, expected_rows)


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    actual, expected = (
        sorted(
            (
                collect_rows(rows)
                if isinstance(rows, DataFrame)
                else map(_normalize_value, rows)
            ),
            key=_order,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _order(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
