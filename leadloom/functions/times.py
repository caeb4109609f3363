"""Date and timestamp expressions.

Every timestamp in the library is a `timestamp_ntz` in UTC. These expressions avoid Spark
functions that use the session time zone, so results are independent of that setting.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    explode,
    expr,
    lit,
    month,
    substring_index,
    to_timestamp_ntz,
    trunc,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)
from pyspark.sql.types import StringType, StructField, TimestampType

from leadloom.functions.columns import as_column, sql_name
from leadloom.functions.numbers import floor_divide

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Group 1 captures the local date and time. A UTC offset is only allowed after a time component.
_ISO_TIME_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?))"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)
_EPOCH = datetime(1970, 1, 1)


def parse_time(column: str) -> Column:
    """Parse `YYYY-MM-DD[(T| )HH:MM[:SS[.fraction]][Z|(+|-)HH:MM]]` as a UTC timestamp; anything else is null.

    The regex validates the format, because a plain cast also accepts strings like `2024-1-5` or `2024`.
    The cast validates the date and time values.
    """
    return expr(parse_time_sql(sql_name(column)))


def parse_time_sql(string_expr: str) -> str:
    """Return the SQL equivalent of `parse_time` for a SQL string expression."""
    local_time = f"try_cast(regexp_extract({string_expr}, r'{_ISO_TIME_PATTERN}', 1) AS TIMESTAMP_NTZ)"
    has_offset = f"substring({string_expr}, -6, 1) IN ('+', '-') AND substring({string_expr}, -3, 1) = ':'"
    offset = f"try_cast(substring({string_expr}, -6) AS INTERVAL HOUR TO MINUTE)"
    return f"if({has_offset}, {local_time} - {offset}, {local_time})"


def as_utc_time(field: StructField, timestamp_format: str | None = None) -> Column:
    """Convert a string, date or timestamp column to a UTC timestamp. The string format defaults to ISO 8601."""
    if isinstance(field.dataType, StringType) and timestamp_format is None:
        return parse_time(field.name)
    column = as_column(field.name)
    if isinstance(field.dataType, StringType):
        is_parseable = try_to_timestamp(column, lit(timestamp_format)).isNotNull()
        return when(is_parseable, to_timestamp_ntz(column, lit(timestamp_format)))
    if isinstance(field.dataType, TimestampType):
        return add_micros(time_literal(_EPOCH), unix_micros(column))
    return column.cast("timestamp_ntz")


def with_valid_time(df: DataFrame, name: str, time: Column) -> DataFrame:
    """Add a parsed timestamp as column `name` and drop the rows where it is null.

    Exploding a single-element array stops the optimizer from inlining the parse expression into the
    filter, which would parse every row twice.
    """
    return df.withColumn(name, explode(array(time))).where(
        f"{sql_name(name)} IS NOT NULL"
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def time_literal(value: datetime | date) -> Column:
    """Build a UTC timestamp literal. Naive datetimes are treated as UTC, and dates as midnight."""
    if isinstance(value, datetime) and value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def add_micros(time: Column | str, micros: Column | int) -> Column:
    """Add microseconds to a timestamp."""
    return as_column(time) + expr("INTERVAL 1 MICROSECOND") * micros


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Count the microseconds from `start` to `end`; negative if `end` is earlier."""
    return call_function(
        "div", as_column(end) - as_column(start), expr("INTERVAL 1 MICROSECOND")
    )


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Count 24-hour periods, rounding down: one hour is 0 days, and minus one hour is -1."""
    return floor_divide(micros_between(start, end), DAY)


def time_bucket(time: Column | str, width: Column | int) -> Column:
    """Return the index of the epoch-aligned bucket of `width` microseconds that contains a timestamp."""
    return floor_divide(micros_between(time_literal(_EPOCH), time), width)


def day_of(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return as_column(time).cast("date")


def week_of(time: Column | str) -> Column:
    """Return the Monday that starts a timestamp's week."""
    return trunc(day_of(time), "week")


def month_of(time: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(day_of(time), "month")


def month_label(time: Column | str) -> Column:
    """Format a timestamp's month as `yyyy-MM`."""
    return substring_index(day_of(time).cast("string"), "-", 2)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from one date to another, ignoring the day of the month."""
    return ((year(end) - year(start)) * 12 + month(end) - month(start)).cast("long")
