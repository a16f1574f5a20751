"""Test number, timestamp and list conversions and the column-wise cleaning operators."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, TimestampNTZType

from tests.builders import evaluate_expression, to_epoch_millis, create_df
from tests.compare import assert_same_rows
from truestars.functions import lists, numbers, times
from truestars.operators import columnwise

NAN, INFINITY = float("nan"), float("inf")


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=UTC)


def assert_conversions(spark, convert, data_type, cases):
    """Check `convert(column, type)` against each (input, expected) pair in `cases`."""
    inputs, expected = zip(*cases)
    spark_type = DataType.fromDDL(data_type)
    assert evaluate_expression(
        spark, lambda value: convert(value, spark_type), data_type, inputs
    ) == list(expected)


def test_to_number_accepts_only_finite_decimals(spark):
    invalid = [
        None,
        "",
        "n/a",
        "$12.50",
        "1,299.00",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "0x1p3",
        ".",
    ]
    valid = [
        ("0", 0),
        ("-1", -1),
        ("1.2e2", 120),
        (" 7.5 ", 7.5),
        ("+.5", 0.5),
        ("3.", 3),
    ]
    assert_conversions(
        spark, numbers.to_number, "string", valid + [(value, None) for value in invalid]
    )
    assert_conversions(
        spark, numbers.to_number, "double", [(NAN, None), (-INFINITY, None), (4.5, 4.5)]
    )


def test_clip_keeps_null(spark):
    clipped = evaluate_expression(
        spark, lambda value: numbers.clip(value, 0, 5), "double", [None, -1, 2, 9]
    )
    assert clipped == [None, 0, 2, 5]


def test_rounding_is_half_to_even_after_scaling(spark):
    values = [0.0625, 0.1875, 0.5015, None]
    rounded = evaluate_expression(
        spark, lambda value: numbers.round_half_even(value, 3), "double", values
    )
    assert rounded == [0.062, 0.188, 0.501, None]


def test_to_timestamp_interprets_all_input_types_as_utc(spark):
    max_millis = to_epoch_millis("2100-01-01") - 1
    in_range = [
        (0, utc_datetime(1970, 1, 1)),
        (max_millis, utc_datetime(2099, 12, 31, 23, 59, 59, 999_000)),
    ]
    assert_conversions(
        spark,
        times.to_timestamp,
        "long",
        in_range + [(n, None) for n in (-1, max_millis + 1, 2**63 - 1)],
    )

    # This wall-clock time falls in the session time zone's DST gap.
    dst_gap_time = utc_datetime(2024, 3, 10, 2, 30)
    valid = [
        ("2024-03-10 02:30:00", dst_gap_time),
        ("2024-03-10T02:30:00", dst_gap_time),
    ]
    invalid = [
        "2023-02-30",
        "2024-1-5",
        "2024-01-05 24:00:00",
        "1969-12-31",
        "2024-01-05\n",
        "now",
    ]
    assert_conversions(
        spark,
        times.to_timestamp,
        "string",
        valid + [(value, None) for value in invalid],
    )
    timestamp_ntz = lit(valid[0][0]).cast(TimestampNTZType())
    assert_same_rows(
        spark.range(1).select(times.to_timestamp(timestamp_ntz, TimestampNTZType())),
        [[dst_gap_time]],
    )
    assert_conversions(
        spark,
        times.to_timestamp,
        "date",
        [(date(2024, 2, 29), utc_datetime(2024, 2, 29))],
    )


@pytest.mark.parametrize(
    "unit, count", [("s", 86_400), ("ms", 86_400_000), ("us", 86_400_000_000)]
)
def test_epoch_units(spark, unit, count):
    converted = columnwise.convert_timestamps(
        create_df(spark, "at long", [(count,)]), ["at"], unit
    )
    assert_same_rows(converted, [(datetime(1970, 1, 2),)])


def test_collapse_handles_lists_and_scalars(spark):
    assert_conversions(
        spark,
        lists.collapse_to_int,
        "array<boolean>",
        [([True, None, False, True], 2), (None, 0)],
    )
    assert_conversions(
        spark, lists.collapse_to_int, "array<double>", [([1.6, 1.6], 3), ([], 0)]
    )
    assert_conversions(
        spark, lists.collapse_to_int, "double", [(3.7, 3), (NAN, 0), (None, 0)]
    )
    assert_conversions(spark, lists.collapse_to_int, "string", [("3", 3), ("3.7", 0)])
    assert_conversions(
        spark, lists.collapse_to_sum, "array<long>", [([5, None, -2], 3), (None, 0)]
    )
    assert_conversions(
        spark, lists.collapse_to_sum, "string", [("3.7", 3.7), ("many", 0)]
    )


def test_scalars_are_wrapped_in_lists(spark):
    assert_conversions(
        spark,
        lists.to_number_list,
        "array<int>",
        [([5, None], [5, None]), ([], []), (None, [None])],
    )
    assert_conversions(spark, lists.to_number_list, "double", [(4, [4]), (NAN, [None])])
    date_cases = [
        ("2024-05-31", [utc_datetime(2024, 5, 31)]),
        ("junk", [None]),
        (None, []),
    ]
    assert_conversions(spark, lists.to_timestamp_list, "string", date_cases)


def test_repeated_count_ignores_nulls(spark):
    values = [[], [None, None], list("aaaabbc"), [None, "", "", "x"]]
    assert evaluate_expression(
        spark, lists.repeated_count, "array<string>", values
    ) == [0, 0, 2, 1]


def test_align_lists_is_idempotent(spark):
    df = create_df(
        spark, "xs array<string>", [(list("abc"),), ([None],), ([],), (None,)]
    )
    aligned = columnwise.align_lists(df, ["xs", "absent"], 2)
    assert_same_rows(aligned, [(["a", "b"],), ([None, ""],), (["", ""],), (["", ""],)])
    assert_same_rows(columnwise.align_lists(aligned, ["xs"], 2), aligned)
    assert_same_rows(
        columnwise.align_lists(spark.range(1), ["id"], 2, "-"), [(["-", "-"],)]
    )


def test_fill_missing(spark):
    df = create_df(
        spark,
        "s string, x double, xs array<string>",
        [(None, NAN, None), (" ", 1, [None])],
    )
    assert_same_rows(columnwise.fill_missing(df), [("", NAN, None), (" ", 1.0, [None])])
    filled = columnwise.fill_missing(df, {"x": 0, "xs": ["none"], "absent": ""})
    assert_same_rows(filled, [(None, 0.0, ["none"]), (" ", 1.0, [None])])


@pytest.mark.parametrize(
    "operator",
    [
        columnwise.coerce_numbers,
        columnwise.convert_timestamps,
        columnwise.strip_texts,
        columnwise.normalize_texts,
    ],
)
def test_missing_columns_are_skipped(spark, operator):
    assert operator(spark.range(1), ["absent"]).dtypes == [("id", "bigint")]


def test_non_string_values_normalize_to_empty_string(spark):
    df = spark.range(1).withColumn("xs", lit([" <b>A</b>", None]))
    assert_same_rows(columnwise.normalize_texts(df, ["id", "xs"]), [("", ["a", ""])])


def test_parsing_fractional_seconds_and_zone_offsets_is_opt_in(spark):
    extended_cases = {
        "2024-05-31T08:15:00Z": datetime(2024, 5, 31, 8, 15),
        "2024-05-31 08:15:00.25": datetime(2024, 5, 31, 8, 15, 0, 250_000),
        "2024-05-31T08:15:00.000001-0230": datetime(2024, 5, 31, 10, 45, 0, 1),
        "2024-05-31T08:15:00+99:00": None,
        "2024-05-31Z": None,
    }
    basic_cases = [("2024-05-31", datetime(2024, 5, 31))]
    df = create_df(
        spark,
        "text string, at string",
        [(t, t) for t, _ in [*extended_cases.items(), *basic_cases]],
    )
    parsed_with_zones = columnwise.convert_timestamps(df, ["at"], zones=True)
    assert_same_rows(parsed_with_zones, [*extended_cases.items(), *basic_cases])
    assert_same_rows(columnwise.convert_timestamps(df, ["at"]).dropna(), basic_cases)
