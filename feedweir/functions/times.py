"""Date and time parsing, and wall-clock arithmetic.

Wall-clock times are ``timestamp_ntz``. ``date_trunc``, ``date_format`` and ``timestampdiff`` are
avoided because they convert through the session time zone, which shifts times such as 02:30 during
a daylight saving transition.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    regexp_replace,
    sequence,
    substring,
    timestamp_add,
    transform,
    unix_date,
    when,
)

MINUTES_PER_DAY = 1440

_FOUR_DIGIT_YEAR = r"\A\s*+(?!0000)\d{4}(?!\d)"
_LOCAL_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d\z"
_CLOCK_TIME_12H = r"\A(?:0[1-9]|1[0-2]):[0-5]\d [AaPp][Mm]\z"
_MONTH_DAY_YEAR = r"\A(\d\d?)/(\d\d?)/(\d{4})\z"


def cast_date(text: Column) -> Column:
    """Parse an ISO date. Accepts ``2022-1-5`` and a trailing time, but not ``1/5/2022``."""
    return when(text.rlike(_FOUR_DIGIT_YEAR), text.try_cast("date"))


def cast_slashed_date(text: Column) -> Column:
    """Parse a date in strict month/day/year format."""
    iso_date = regexp_replace(text, _MONTH_DAY_YEAR, "$3-$1-$2")
    return when(text.rlike(_MONTH_DAY_YEAR), cast_date(iso_date))


def date_range(start: Column | str, end: Column | str) -> Column:
    """Return an array of all dates from ``start`` to ``end``, inclusive."""
    epoch_days = sequence(unix_date(start), unix_date(end))
    return transform(epoch_days, lambda day: date_from_unix_date(day))


def parse_local_time(text: Column) -> Column:
    """Parse a wall-clock timestamp in strict ``yyyy-MM-dd HH:mm`` format."""
    return when(text.rlike(_LOCAL_TIME), text.try_cast("timestamp_ntz"))


def _parse_clock_hour(time_12h: Column) -> Column:
    pm_offset = when(substring(time_12h, 7, 1).isin("P", "p"), 12).otherwise(0)
    return substring(time_12h, 1, 2).try_cast("int") % 12 + pm_offset


def clock_to_timestamp(text: Column) -> Column:
    """Parse a 12-hour time such as ``06:12 AM`` into a timestamp on 1970-01-01."""
    minutes = _parse_clock_hour(text) * 60 + substring(text, 4, 2).try_cast("int")
    return when(text.rlike(_CLOCK_TIME_12H), from_wall_clock_minutes(minutes))


def time_of_day(timestamp: Column) -> Column:
    """Format a whole-second timestamp as ``HH:mm:ss``. Strings in that format pass through."""
    return substring(timestamp.cast("string"), -8, 8)


def clock_to_24h(text: Column) -> Column:
    """Convert a 12-hour time to ``HH:mm:ss``, e.g. ``12:05 AM`` to ``00:05:00``."""
    hour = lpad(_parse_clock_hour(text).cast("string"), 2, "0")
    return when(
        text.rlike(_CLOCK_TIME_12H), concat(hour, substring(text, 3, 3), lit(":00"))
    )


def to_wall_clock_minutes(column: str) -> Column:
    """Convert the wall-clock timestamp in ``column`` to whole minutes since 1970-01-01 00:00."""
    days_sql = f"bigint(unix_date(date(`{column}`)))"
    return expr(
        f"{days_sql} * {MINUTES_PER_DAY} + hour(`{column}`) * 60 + minute(`{column}`)"
    )


def from_wall_clock_minutes(minutes: Column) -> Column:
    """Convert the result of :func:`to_wall_clock_minutes` back to a timestamp."""
    return timestamp_add("MINUTE", minutes, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def truncate_to_hour(column: str) -> Column:
    """Truncate the wall-clock timestamp in ``column`` to the hour."""
    return from_wall_clock_minutes(floor(to_wall_clock_minutes(column) / 60) * 60)
