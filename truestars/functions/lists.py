"""Expressions for array columns and for columns that may be either arrays or scalars."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_repeat,
    array_size,
    coalesce,
    concat,
    lit,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, IntegralType, StringType

from truestars.functions.numbers import to_number
from truestars.functions.times import to_timestamp


def or_empty(values: Column | str) -> Column:
    """Replace a NULL array with an empty array."""
    return coalesce(values, array())


def length(values: Column | str) -> Column:
    """Return the array size, including null elements, or 0 for a NULL array."""
    return array_size(or_empty(values)).cast("long")


def pad_or_truncate(
    values: Column | str, target_length: int, fill_value: Column
) -> Column:
    """Truncate or right-pad an array to `target_length`, treating NULL as empty."""
    truncated = F.slice(or_empty(values), 1, target_length)
    return concat(
        truncated, array_repeat(fill_value, target_length - array_size(truncated))
    )


def collapse_to_sum(value: Column, data_type: DataType) -> Column:
    """Return an array's sum or a scalar as a double. Null and invalid values count as 0."""
    if isinstance(data_type, ArrayType):
        return aggregate(
            or_empty(value),
            lit(0.0),
            lambda acc, element: acc + collapse_to_sum(element, data_type.elementType),
        )
    return coalesce(to_number(value, data_type), lit(0.0))


def collapse_to_int(value: Column, data_type: DataType) -> Column:
    """Truncate an array's sum or a scalar to a long. True is 1; null and invalid values are 0."""
    if not isinstance(data_type, (BooleanType, IntegralType, StringType)):
        value = collapse_to_sum(value, data_type)
    return coalesce(value.try_cast("long"), lit(0))


def to_number_list(value: Column, data_type: DataType) -> Column:
    """Convert to an array of finite doubles. A scalar or NULL becomes a single-element array."""
    if not isinstance(data_type, ArrayType):
        return array(to_number(value, data_type))
    numbers = transform(
        value, lambda element: to_number(element, data_type.elementType)
    )
    return coalesce(numbers, array(lit(None).cast("double")))


def to_timestamp_list(value: Column, data_type: DataType) -> Column:
    """Convert to a timestamp array, nulling invalid elements. NULL input becomes an empty array."""
    if not isinstance(data_type, ArrayType):
        return or_empty(when(value.isNotNull(), array(to_timestamp(value, data_type))))
    return or_empty(
        transform(value, lambda item: to_timestamp(item, data_type.elementType))
    )


def repeated_count(ordered: Column | str) -> Column:
    """Count the distinct non-null values that occur more than once in a sorted array."""
    shifted = F.slice(ordered, 2, array_size(ordered))
    duplicates = zip_with(
        ordered, shifted, lambda left, right: when(left == right, left)
    )
    return array_size(array_distinct(array_compact(duplicates)))


def central_moments(values: Column) -> Column:
    """Return a struct of an array's `mean` and population central moments `m2`, `m3` and `m4`.

    The array must not contain nulls. Deviations from the mean are computed in a second pass for
    numerical stability. All four fields are NULL for an empty array.
    """
    count = array_size(values)
    mean = try_divide(aggregate(values, lit(0.0), lambda acc, x: acc + x), count)
    orders = {"m2": 2, "m3": 3, "m4": 4}

    def accumulate(acc: Column, x: Column) -> Column:
        power_sums = [
            (acc[m] + (x - acc["mean"]) ** k).alias(m) for m, k in orders.items()
        ]
        return struct(acc["mean"].alias("mean"), *power_sums)

    def finalize(acc: Column) -> Column:
        moments = [try_divide(acc[m], count).alias(m) for m in orders]
        return struct(acc["mean"].alias("mean"), *moments)

    initial_value = struct(mean.alias("mean"), *[lit(0.0).alias(m) for m in orders])
    return aggregate(values, initial_value, accumulate, finalize)
