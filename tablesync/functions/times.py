"""Date and time arithmetic that is independent of the session time zone.

Spark's ``date_trunc``, ``timestampdiff`` and ``date_format``, and ``lit`` of a ``datetime``, all
convert through the session or system time zone, which shifts timestamps that fall in a daylight
saving gap. These expressions use ``timestamp_ntz`` throughout.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    expr,
    lit,
    to_date,
    unix_micros,
)
from pyspark.sql.types import (
    DateType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablesync.errors import MappingError
from tablesync.functions.columns import find_field, quoted_col

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)


def timestamp(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value}'" if value else "CAST(NULL AS TIMESTAMP_NTZ)")


def calendar_day(value: date) -> Column:
    """Return a ``date`` literal; unlike ``lit``, this supports sentinel years such as 1."""
    return expr(f"DATE '{value}'")


def is_time_field(field: StructField) -> bool:
    """Return whether the field is a date or timestamp, and so usable as a window column."""
    return isinstance(field.dataType, (DateType, TimestampNTZType, TimestampType))


def require_time_field(schema: StructType, name: str | None) -> StructField:
    """Return the date or timestamp field ``name`` (case-insensitive), or raise ``MappingError``."""
    field = find_field(schema, name)
    if field is None or not is_time_field(field):
        raise MappingError(f"{name!r} is not a date or timestamp column")
    return field


def as_timestamp_ntz(schema: StructType, name: str) -> Column:
    """Convert a column to ``timestamp_ntz``: dates at midnight, zone-aware timestamps in UTC."""
    field = require_time_field(schema, name)
    if isinstance(field.dataType, TimestampType):
        return add_steps(EPOCH, unix_micros(quoted_col(field.name)), MICROSECOND)
    return quoted_col(field.name).cast(TimestampNTZType())


def day_of(schema: StructType, name: str) -> Column:
    """Return the date part of a date or timestamp column."""
    return to_date(as_timestamp_ntz(schema, name))


def midnight(day: Column) -> Column:
    """Return the start-of-day timestamp for a date."""
    return day.cast(TimestampNTZType())


def to_microseconds(duration: Column) -> Column:
    """Convert an interval to an exact number of microseconds."""
    return call_function("div", duration, lit(MICROSECOND))


def floor_div(micros: Column, step: timedelta) -> Column:
    """Return the largest integer n, possibly negative, with ``n * step <= micros`` microseconds."""
    step_micros = step // MICROSECOND
    # ``div`` truncates towards zero, so first add whole steps to make the dividend positive.
    bias = 2**62 // step_micros
    return call_function("div", micros + bias * step_micros, lit(step_micros)) - bias


def floor_steps(duration: Column, step: timedelta) -> Column:
    """Return the largest integer n, possibly negative, with ``n * step <= duration``."""
    return floor_div(to_microseconds(duration), step)


def ceil_steps(duration: Column, step: timedelta) -> Column:
    """Return the smallest integer n, possibly negative, with ``n * step >= duration``."""
    return -floor_steps(-duration, step)


def add_steps(origin: datetime, count: Column, step: timedelta) -> Column:
    """Return ``origin + count * step``."""
    return timestamp(origin) + lit(step) * count


def local_day(utc_time: Column, time_zone: str) -> Column:
    """Return the local date in ``time_zone`` for a UTC timestamp."""
    return to_date(convert_timezone(lit("UTC"), lit(time_zone), utc_time))


def local_midnight_in_utc(day: Column, time_zone: str) -> Column:
    """Return the UTC timestamp at which a date starts in ``time_zone``."""
    return convert_timezone(lit(time_zone), lit("UTC"), midnight(day))
