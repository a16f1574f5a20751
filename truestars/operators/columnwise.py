"""Column-level cleaning transforms. Columns missing from the DataFrame are skipped."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, coalesce, col, lit, nanvl, transform
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StringType

from truestars.functions import lists
from truestars.functions.markup import normalize_text
from truestars.functions.numbers import to_number
from truestars.functions.text import strip
from truestars.functions.times import to_timestamp


def map_columns(
    df: DataFrame, names: Iterable[str], convert: Callable[[Column, DataType], Column]
) -> DataFrame:
    """Replace each named column with `convert(column, data_type)` in a single projection."""
    types = {field.name: field.dataType for field in df.schema}
    exprs = {name: convert(col(name), types[name]) for name in names if name in types}
    return df.withColumns(exprs) if exprs else df


def fill_missing(
    df: DataFrame, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Replace nulls and NaNs with a per-column default, which may be a scalar or a list.

    Without `defaults`, every string column is filled with the empty string.
    """
    types = {field.name: field.dataType for field in df.schema}
    defaults = defaults or {
        name: "" for name in types if isinstance(types[name], StringType)
    }

    def fill_column(name: str) -> Column:
        default = lit(defaults[name]).cast(types[name])
        value = coalesce(name, default)
        may_be_nan = isinstance(types[name], (DoubleType, FloatType))
        return nanvl(value, default) if may_be_nan else value

    return df.withColumns(
        {name: fill_column(name) for name in defaults if name in types}
    )


def coerce_numbers(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Coerce columns to finite doubles; invalid values become NULL."""
    return map_columns(df, names, to_number)


def convert_timestamps(
    df: DataFrame, names: Iterable[str], unit: str = "ms", zones: bool = False
) -> DataFrame:
    """Convert strings or epoch values in `unit` to timestamps; invalid values become NULL.

    With `zones`, strings may also include fractional seconds and a time zone offset.
    """
    return map_columns(
        df, names, lambda value, dtype: to_timestamp(value, dtype, unit, zones)
    )


def strip_texts(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Cast columns to string and strip leading and trailing whitespace, preserving nulls."""
    return map_columns(df, names, lambda value, _: strip(value.cast("string")))


def normalize_texts(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Normalize string and string array columns to lowercase plain text without HTML."""

    def normalize_column(value: Column, dtype: DataType) -> Column:
        if isinstance(dtype, ArrayType):
            return transform(
                lists.or_empty(value), lambda x: normalize_column(x, dtype.elementType)
            )
        return normalize_text(value) if isinstance(dtype, StringType) else lit("")

    return map_columns(df, names, normalize_column)


def align_lists(
    df: DataFrame, names: Iterable[str], target_length: int, pad_value: object = ""
) -> DataFrame:
    """Pad or truncate array columns to `target_length`. Non-array columns become all padding."""

    def align_column(values: Column, dtype: DataType) -> Column:
        if not isinstance(dtype, ArrayType):
            return array_repeat(lit(pad_value), target_length)
        return lists.pad_or_truncate(
            values, target_length, lit(pad_value).cast(dtype.elementType)
        )

    return map_columns(df, names, align_column)
