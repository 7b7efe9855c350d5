"""UTC time arithmetic.

All calculations use epoch microseconds, so results are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    replace,
    rlike,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

TEN_MINUTES = timedelta(minutes=10)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_MICROSECOND = timedelta(microseconds=1)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# The only timestamp format accepted in payloads. Year 0000 is not a valid calendar year.
_PAYLOAD_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // _MICROSECOND


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    return duration_micros((dt if dt.tzinfo else dt.replace(tzinfo=UTC)) - _EPOCH)


def from_epoch_micros(value: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + value * _MICROSECOND


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    return timestamp_micros(lit(epoch_micros(dt)))


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{duration_micros(duration)} microseconds"


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def slot(timestamp: Column | str, window_size: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains the timestamp."""
    micros = unix_micros(timestamp)
    window_micros = lit(duration_micros(window_size))
    return call_function("div", micros - pmod(micros, window_micros), window_micros)


def slot_start(slot_index: Column, window_size: timedelta) -> Column:
    """Return the window start timestamp for an index computed by `slot`."""
    return timestamp_micros(slot_index * duration_micros(window_size))


def period_start(timestamp: Column | str, window_size: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned window."""
    return slot_start(slot(timestamp, window_size), window_size)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(slot(timestamp, DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def parse_utc(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` as a UTC timestamp; null for any other input."""
    parsed = concat(text, lit("Z")).try_cast("timestamp")
    return when(rlike(text, lit(_PAYLOAD_TIMESTAMP_PATTERN)), parsed)


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as `parse_utc` expects, omitting fractional seconds when zero."""
    micros = unix_micros(timestamp)
    fraction = pmod(micros, lit(1_000_000))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    timestamp_ntz = epoch + lit(_MICROSECOND) * (micros - fraction)
    fraction_suffix = concat(lit("."), lpad(fraction.cast("string"), 6, "0"))
    return concat(
        replace(timestamp_ntz.cast("string"), lit(" "), lit("T")),
        when(fraction != 0, fraction_suffix).otherwise(""),
    )
