"""Parsing and date helpers for export timestamps such as `2024-12-30 23:05:00 -0500`.

Each string encodes two times. The *local* (wall-clock) time is what the device displayed and
determines a row's date. The *epoch* time is the local time minus the UTC offset and is used for
durations. Both are represented as seconds since 1970-01-01 00:00, so date arithmetic uses
integers and is independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    expr,
    floor,
    get,
    lit,
    substring,
    weekday,
    when,
)

MINUTE = 60
HOUR = 3600
DAY = 86400

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Valid UTC offsets range from -18 to +18 hours, matching Spark's time zone limits.
_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d [+-](?:0\d[0-5]\d|1[0-7][0-5]\d|1800)\z"
)


def _parse_field(text: Column, position: int, length: int, data_type: str) -> Column:
    # The format is ASCII, so slice bytes to avoid the cost of counting characters.
    return (
        substring(text.cast("binary"), position, length)
        .cast("string")
        .try_cast(data_type)
    )


def parse_wall_clock(text: Column) -> Column:
    """Parse the local time of an already validated timestamp string as `timestamp_ntz`."""
    return _parse_field(text, 1, 19, "timestamp_ntz")


def offset_seconds(text: Column) -> Column:
    """Return the UTC offset of a validated timestamp string in seconds: `-0330` gives -12600."""
    offset_hhmm = _parse_field(text, 21, 5, "int")
    return (offset_hhmm / 100).cast("int") * HOUR + offset_hhmm % 100 * MINUTE


def parse_timestamp(text: Column) -> Column:
    """Apply `parse_wall_clock` to valid timestamps in the exact export format, else return null."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN) & ~text.startswith("0000"),
        parse_wall_clock(text),
    )


def parse_local_seconds(text: Column) -> Column:
    """Parse a timestamp string to local seconds since 1970-01-01, or null if invalid."""
    return (parse_timestamp(text) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "long"
    )


def parse_epoch_seconds(text: Column) -> Column:
    """Parse a timestamp string to Unix epoch seconds, or null if invalid."""
    return parse_local_seconds(text) - offset_seconds(text)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the seconds between two timestamp strings, accounting for their UTC offsets."""
    return parse_epoch_seconds(end) - parse_epoch_seconds(start)


def local_date(local_seconds: Column) -> Column:
    """Convert local seconds to a date. Passing epoch seconds gives the UTC date."""
    return date_from_unix_date(floor(local_seconds / DAY).cast("int"))


def weekday_name(day: Column) -> Column:
    """Return the weekday name, `Monday` through `Sunday`."""
    return get(lit(list(WEEKDAYS)), weekday(day))


def week_ending(day: Column) -> Column:
    """Return the Sunday on or after `day`."""
    return date_add(day, 6 - weekday(day))
