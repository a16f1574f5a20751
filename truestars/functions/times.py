"""Date and timestamp expressions that use UTC regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    length,
    lit,
    timestamp_micros,
    trunc,
    unix_millis,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
)

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
DAY_MICROS = 1000 * DAY_MS

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROS_PER_UNIT = {"s": 1_000_000, "ms": 1000, "us": 1}
_DATE = r"(?:19[7-9][0-9]|20[0-9]{2})-[0-9]{2}-[0-9]{2}"
_TIME = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
_ZONE = r"(?:Z|[+-][0-9]{2}:?[0-9]{2})"


def epoch_micros(timestamp: datetime) -> int:
    """Return microseconds since the Unix epoch, treating naive datetimes as UTC."""
    if timestamp.tzinfo is None:
        timestamp = timestamp.replace(tzinfo=UTC)
    return (timestamp - _EPOCH) // timedelta(microseconds=1)


def from_epoch(value: Column, unit: str = "ms") -> Column:
    """Convert an epoch value (`s`, `ms` or `us`) to a timestamp, or NULL outside 1970-2099."""
    micros_per_unit = _MICROS_PER_UNIT[unit]
    upper_bound = epoch_micros(datetime(2100, 1, 1)) // micros_per_unit
    return when(
        (value >= 0) & (value < upper_bound),
        timestamp_micros(value.cast("long") * micros_per_unit),
    )


def parse_timestamp(text: Column, zones: bool = False) -> Column:
    """Parse `yyyy-MM-dd` in 1970-2099, optionally followed by a space or `T` and `HH:mm:ss`.

    If `zones` is true, the time may also include fractional seconds and `Z` or a UTC offset.
    Any other input, including invalid dates, becomes NULL.
    """
    utc_text = concat(text, when(length(text) == 10, " 00:00:00Z").otherwise("Z"))
    zoned_text = (
        when(text.rlike(rf"{_ZONE}\z"), text).otherwise(utc_text) if zones else utc_text
    )
    time_pattern = rf"{_TIME}(?:\.[0-9]+)?{_ZONE}?" if zones else _TIME
    return when(
        text.rlike(rf"\A{_DATE}(?:{time_pattern})?\z"), zoned_text.try_cast("timestamp")
    )


def to_timestamp(
    value: Column, data_type: DataType, unit: str = "ms", zones: bool = False
) -> Column:
    """Convert a string, epoch value, date or TIMESTAMP_NTZ to a timestamp, or NULL if invalid."""
    if isinstance(data_type, StringType):
        return parse_timestamp(value, zones)
    if isinstance(data_type, NumericType):
        return from_epoch(value, unit)
    if isinstance(data_type, (DateType, TimestampNTZType)):
        return concat(value.cast("timestamp_ntz").cast("string"), lit("Z")).cast(
            "timestamp"
        )
    return value.cast("timestamp")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_millis(timestamp) / DAY_MS).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")
