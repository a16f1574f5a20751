"""Flatten arbitrary nested JSON into a table of paths and values without a known schema."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    map_from_arrays,
    replace,
    schema_of_variant,
    try_element_at,
    try_parse_json,
    when,
)

from truestars.functions.numbers import finite_or_null
from truestars.session import session_settings
from truestars.sources.workspace import stage

PATH = "attribute_path"

# Spark rejects objects with duplicate keys by default. With this setting, the last value is kept.
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Nesting levels expanded per pass. Deeper values are handled by the next pass.
_LEVELS_PER_PASS = 6


def flatten_json(df: DataFrame, column: str) -> DataFrame:
    """Flatten the JSON object or array in `column` to one row per leaf, keeping the other columns.

    A leaf is a string, number, boolean, null, empty array or empty object at any depth, with its
    type in `json_type`. `attribute_path` is its JSON Pointer, with key case preserved. `text_value`
    is set for strings and booleans, and `number_value` for finite numbers. Duplicate keys keep the
    last value. Null, malformed, empty and scalar documents produce no rows.

    All levels are expanded within the row's partition, so no shuffle is needed.
    """
    spark = df.sparkSession
    other_cols = df.drop(column).columns
    with session_settings(spark, _ALLOW_DUPLICATE_KEYS_CONF):
        roots = df.select(
            *other_cols, lit("").alias(PATH), try_parse_json(column).alias("_value")
        )
        passes = [stage(_expand_nodes(roots).filter(col(PATH) != ""))]
    while not (pending := passes[-1].filter(~col("_is_leaf"))).isEmpty():
        passes.append(stage(_expand_nodes(pending)))

    nodes = reduce(DataFrame.union, passes)
    value = col("_value")
    json_type = col("json_type")
    leaves = nodes.filter("_is_leaf").withColumn("json_type", _json_type(value))
    return leaves.select(
        *other_cols,
        PATH,
        json_type,
        when(json_type.isin("string", "boolean"), value.try_cast("string")).alias(
            "text_value"
        ),
        when(json_type == "number", finite_or_null(value.try_cast("double"))).alias(
            "number_value"
        ),
    )


def _expand_nodes(nodes: DataFrame) -> DataFrame:
    """Explode each value by up to `_LEVELS_PER_PASS` levels. Leaves pass through unchanged."""
    explode = nodes.sparkSession.tvf.variant_explode_outer
    children = explode(col("_value").outer()).toDF("_position", "_name", "_child")
    escaped = replace(replace("_name", lit("~"), lit("~0")), lit("/"), lit("~1"))
    path_segment = coalesce(escaped, col("_position").cast("string"))
    child_cols = {
        PATH: concat_ws("/", PATH, path_segment),
        "_value": coalesce("_child", "_value"),
        "_is_leaf": isnull("_position"),
    }
    for _ in range(_LEVELS_PER_PASS):
        nodes = nodes.lateralJoin(children).withColumns(child_cols)
        nodes = nodes.drop("_position", "_name", "_child")
    return nodes


def _json_type(leaf: Column) -> Column:
    type_names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    type_names |= {"ARRAY<VOID>": "array", "OBJECT<>": "object"}
    type_map = map_from_arrays(lit(list(type_names)), lit(list(type_names.values())))
    return coalesce(try_element_at(type_map, schema_of_variant(leaf)), lit("number"))
