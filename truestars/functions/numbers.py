"""Numeric expressions that represent missing values as NULL, never NaN or infinity."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    rint,
    when,
)
from pyspark.sql.types import DataType, StringType

DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

# Floating-point sums vary with summation order, but the error is far below this precision.
_STABLE_DECIMALS = 9


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with NULL."""
    value = col(value) if isinstance(value, str) else value
    # Spark sorts NaN above infinity, so one comparison excludes both.
    return when(F.abs(value) < float("inf"), value)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding spaces, or return NULL.

    A plain cast would also accept Java formats such as `12d`, `0x1p3` and `Infinity`.
    """
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def to_number(value: Column, data_type: DataType) -> Column:
    """Cast any scalar column to a finite double. Invalid values become NULL."""
    if isinstance(data_type, StringType):
        return parse_decimal(value)
    return finite_or_null(value.cast("double"))


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clamp to `[lower, upper]`, preserving NULL, which `least` and `greatest` would skip."""
    return when(value.isNotNull(), least(greatest(value, lit(lower)), lit(upper)))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even, scaling in double precision to match NumPy."""
    scale = float(10**decimals)
    return rint(value * scale) / scale


def round_for_stability(value: Column | str) -> Column:
    """Round off floating-point noise so that rankings and threshold checks are deterministic."""
    return F.round(value, _STABLE_DECIMALS)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def fraction_where(condition: Column | str) -> Column:
    """Return the fraction of all rows in a group for which `condition` is true."""
    return count_if(condition) / count("*")
