"""Parse raw strings into typed records and workouts without dropping rows or shuffling."""

from collections.abc import Sequence
from datetime import timedelta
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod, when

from pulsefold import vocabulary
from pulsefold.functions.entries import workout_metadata, workout_statistic
from pulsefold.functions.numbers import (
    decode_value,
    elevation_meters,
    parse_number,
    round_half_even,
)
from pulsefold.functions.sleep import is_sleep, shift_sleep_time
from pulsefold.functions.text import relabel, split_quantity, strip_type_prefix
from pulsefold.functions.times import (
    DAY,
    HOUR,
    parse_local_seconds,
    local_date,
    offset_seconds,
    parse_wall_clock,
)
from pulsefold.operators.columns import (
    with_pushdown_barrier,
    filter_from_date,
    select_category,
)
from pulsefold.schemas import RECORDS, WORKOUTS
from pulsefold.settings import DEFAULTS, Settings

HAS_VALID_DATES = "start_date IS NOT NULL AND end_date IS NOT NULL"

# Maps each input column overwritten by parsing to the column that preserves its raw value.
_RAW_COLUMN_MAP = {
    "type": "raw_type",
    "unit": "raw_unit",
    "value": "raw_value",
    "workout_activity_type": "raw_activity",
    "duration": "raw_duration",
    "start_date": "raw_start",
    "end_date": "raw_end",
}


def normalize_records(
    raw_records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the typed records table.

    Type prefixes are stripped and values are parsed as numbers. A sleep record's value is its
    duration in seconds, and its timestamps are shifted forward to assign it to the day the night
    ends. Unparseable numbers and timestamps become null.
    """
    return parse_records(raw_records, settings).selectExpr(*RECORDS.names)


def normalize_workouts(
    raw_workouts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the typed, flattened workouts table.

    Duration is rounded to whole minutes, and distance and ascent to one decimal. Units are kept
    for inspection but never used for conversion. Unparseable numbers and timestamps become null.
    """
    return parse_workouts(raw_workouts, settings).selectExpr(*WORKOUTS.names)


def parse_records(raw_records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse records into the `normalize_records` columns plus raw and intermediate columns.

    The extra columns include the unshifted `start_clock`, `end_clock`, `start_instant` and
    `end_instant` in seconds, the original strings in `raw_type`, `raw_unit`, `raw_start` and
    `raw_end`, and all other input columns. Spark prunes any that a query does not use.
    """
    return sleep_as_duration(
        _with_clocks(raw_records).withColumns(_record_columns(settings))
    )


def parse_workouts(raw_workouts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse workouts into the `normalize_workouts` columns plus raw and intermediate columns.

    The extra columns are `*_clock` and `*_instant` as in `parse_records`, the original strings in
    `raw_activity`, `raw_duration`, `raw_start` and `raw_end`, the selected `raw_distance` and
    `raw_elevation` entries, and all other input columns.
    """
    raw_columns, typed_columns = _workout_columns(settings)
    return (
        _with_clocks(raw_workouts).withColumns(raw_columns).withColumns(typed_columns)
    )


def sleep_as_duration(records: DataFrame) -> DataFrame:
    """Set each sleep record's value to its duration modulo one day, and its unit to `s`."""
    return records.withColumns(_sleep_columns())


def timed(df: DataFrame) -> DataFrame:
    """Filter typed records or workouts to those with valid start and end timestamps."""
    return df.filter(HAS_VALID_DATES)


def filter_by_type(records: DataFrame, *types: str) -> DataFrame:
    """Filter records to the given types.

    A predicate on a computed column cannot be pushed down to the scan, so parsed records also get
    a looser filter on `raw_type` to enable data skipping.
    """
    if "raw_type" in records.columns:
        records = records.filter(reduce(or_, map(col("raw_type").endswith, types)))
    return select_category(records, "type", *types)


def filter_by_min_date(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep rows dated `settings.min_date` or later, with pushdown as in `filter_by_type`."""
    max_shift = get_max_date_shift(settings)
    if "raw_end" in df.columns and settings.min_date.toordinal() > max_shift.days:
        # Raw timestamp strings sort lexicographically in date order.
        df = df.filter(col("raw_end") >= str(settings.min_date - max_shift))
    return filter_from_date(df, "end_date", settings.min_date)


def get_max_date_shift(settings: Settings) -> timedelta:
    """Return an upper bound on the difference between a record's assigned date and raw date."""
    return timedelta(days=abs(settings.sleep_shift_hours) // 24 + 1)


def filter_by_duration(
    parsed_records: DataFrame, min_seconds: int, max_seconds: int
) -> DataFrame:
    """Keep parsed records with a duration between `min_seconds` and `max_seconds`, inclusive."""
    spans = with_pushdown_barrier(
        parsed_records, "start_instant", "end_instant", "elapsed_seconds"
    )
    return spans.filter(col("elapsed_seconds").between(min_seconds, max_seconds))


def select_raw_columns(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` from parsed records or workouts, restoring their raw input values."""
    return parsed.selectExpr(
        *(f"`{_RAW_COLUMN_MAP.get(name, name)}` AS `{name}`" for name in columns)
    )


def _with_clocks(raw: DataFrame) -> DataFrame:
    start, end = _clock_columns()
    parsed = raw.withColumn("end_clock", end).withColumn("start_clock", start)
    return with_pushdown_barrier(parsed, "start_clock", "end_clock")


# Each Column operation is a call into the JVM, so these large expressions are cached.


@cache
def _clock_columns() -> tuple[Column, Column]:
    start = col("start_date")
    end = col("end_date")
    # Most measurements have the same start and end, so only one timestamp needs parsing.
    start_clock = when(start == end, col("end_clock")).otherwise(
        parse_local_seconds(start)
    )
    return start_clock, parse_local_seconds(end)


def _time_columns(boundary: str) -> dict[str, Column]:
    raw_timestamp = col(f"{boundary}_date")
    local_seconds = col(f"{boundary}_clock")
    return {
        f"raw_{boundary}": raw_timestamp,
        f"{boundary}_instant": local_seconds - offset_seconds(raw_timestamp),
        f"{boundary}_datetime": when(
            local_seconds.isNotNull(), parse_wall_clock(raw_timestamp)
        ),
        f"{boundary}_date": local_date(local_seconds),
    }


@cache
def _record_columns(settings: Settings) -> dict[str, Column]:
    record_type, value = col("type"), col("value")
    is_sleep_record = is_sleep(value)
    shift_hours = settings.sleep_shift_hours
    shift_seconds = when(is_sleep_record, shift_hours * HOUR).otherwise(0)
    time_columns = _time_columns("start") | _time_columns("end")
    for boundary in ("start", "end"):
        time_columns[f"{boundary}_datetime"] = shift_sleep_time(
            time_columns[f"{boundary}_datetime"], is_sleep_record, shift_hours
        )
        time_columns[f"{boundary}_date"] = local_date(
            col(f"{boundary}_clock") + shift_seconds
        )
    return {
        "raw_type": record_type,
        "raw_unit": col("unit"),
        "raw_value": value,
        "type": strip_type_prefix(record_type, len(vocabulary.RECORD_TYPE_PREFIX)),
        "value": decode_value(value, settings.strict, settings.other_tokens),
        "elapsed_seconds": time_columns["end_instant"] - time_columns["start_instant"],
        **time_columns,
    }


@cache
def _sleep_columns() -> dict[str, Column]:
    is_sleep_record = is_sleep(col("raw_value"))
    duration_seconds = pmod("elapsed_seconds", DAY).cast("double")
    return {
        "value": when(is_sleep_record, duration_seconds).otherwise(col("value")),
        "unit": when(is_sleep_record, "s").otherwise(col("unit")),
    }


@cache
def _workout_columns(settings: Settings) -> tuple[dict[str, Column], dict[str, Column]]:
    activity = col("workout_activity_type")
    duration = col("duration")
    raw_columns = {
        "raw_activity": activity,
        "raw_duration": duration,
        "raw_distance": workout_statistic(
            col("statistics"), settings.distance_statistic
        ),
        "raw_elevation": workout_metadata(col("metadata"), settings.elevation_key),
    }
    ascent, ascent_unit = split_quantity(col("raw_elevation.value"))
    typed_columns = {
        "workout_activity_type": strip_type_prefix(
            activity, len(vocabulary.ACTIVITY_PREFIX)
        ),
        "duration": round_half_even(parse_number(duration)).try_cast("long"),
        "distance_walking_running": round_half_even(
            parse_number(col("raw_distance.sum")), 1
        ),
        "distance_walking_running_unit": col("raw_distance.unit"),
        "elevation_ascended": elevation_meters(ascent),
        "elevation_ascended_unit": relabel(ascent_unit, {"cm": "m"}),
        **_time_columns("start"),
        **_time_columns("end"),
    }
    return raw_columns, typed_columns
