"""Unrounded sums per subject and day, from which the daily table is derived.

Every measure is additive and can be re-aggregated with `sum`. The same rows therefore support full
rebuilds, late-arriving batches and streaming, and rounding is only applied to a day's full sum.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when
from pyspark.sql.types import StructType

from pulsefold import vocabulary
from pulsefold.functions.sums import (
    WIDE_INTEGER,
    partial_sum_column_names,
    partial_sums,
    wide_sum,
)
from pulsefold.plans.normalize import timed
from pulsefold.schemas import DATE, DOUBLE, LONG, SUBJECT, struct_of
from pulsefold.settings import DEFAULTS, RUNNING_COLUMNS, Settings

DAY_KEY = ("subject_id", "end_date")

STAGE_SECONDS = {
    "core_seconds": vocabulary.CORE,
    "deep_seconds": vocabulary.DEEP,
    "rem_seconds": vocabulary.REM,
}


def record_sums_schema(settings: Settings) -> StructType:
    """Return the output schema of `aggregate_daily_records`."""
    sum_columns = [
        *STAGE_SECONDS,
        *partial_sum_column_names(*(metric.column for metric in settings.metrics)),
    ]
    return struct_of(
        SUBJECT,
        end_date=DATE,
        records=LONG,
        **dict.fromkeys(sum_columns, DOUBLE),
        resting_readings=LONG,
    )


def day_sums_schema(settings: Settings) -> StructType:
    """Return the combined schema of `aggregate_daily_records` and `aggregate_daily_workouts`."""
    return struct_of(
        record_sums_schema(settings),
        **{activity.minutes: WIDE_INTEGER for activity in settings.activities},
        **dict.fromkeys(partial_sum_column_names(*RUNNING_COLUMNS), DOUBLE),
    )


def aggregate_daily_records(
    records: DataFrame, settings: Settings = DEFAULTS, keys: Sequence[str] = DAY_KEY
) -> DataFrame:
    """Aggregate timed records of any type by subject and day. Sums with no records are null."""
    return timed(records).groupBy(*keys).agg(*_record_aggregates(settings))


def aggregate_daily_workouts(
    workouts: DataFrame, settings: Settings = DEFAULTS, *extra_aggs: Column
) -> DataFrame:
    """Aggregate timed workouts of any activity by subject and day, including any `extra_aggs`."""
    return (
        timed(workouts)
        .groupBy(*DAY_KEY)
        .agg(*_workout_aggregates(settings), *extra_aggs)
    )


def merge_daily_sums(sums: DataFrame) -> DataFrame:
    """Re-aggregate partial sums into one row per subject and day."""
    aggregates = [
        F.sum(name).alias(name) for name in sums.columns if name not in DAY_KEY
    ]
    return sums.groupBy(*DAY_KEY).agg(*aggregates)


@cache
def _record_aggregates(settings: Settings) -> list[Column]:
    record_type = col("type")
    raw_value = col("raw_value")
    value = col("value")
    aggregates = [expr("count(*) AS records")]
    for name, stage in STAGE_SECONDS.items():
        seconds = when(raw_value == vocabulary.SLEEP_PREFIX + stage, value)
        aggregates.append(F.sum(seconds).alias(name))
    # Treat null values as 0, so a day with only null-valued records sums to 0 instead of null.
    value_or_zero = coalesce(value, lit(0.0))
    for metric in settings.metrics:
        aggregates += partial_sums(
            metric.column, value_or_zero, record_type == metric.type
        )
    resting_bpm = when(record_type == vocabulary.RESTING_HEART_RATE, value)
    return [*aggregates, count(resting_bpm).alias("resting_readings")]


@cache
def _workout_aggregates(settings: Settings) -> list[Column]:
    activity_type, (miles_col, ascent_col) = (
        col("workout_activity_type"),
        RUNNING_COLUMNS,
    )
    return [
        *(
            wide_sum(when(activity_type == activity.type, col("duration"))).alias(
                activity.minutes
            )
            for activity in settings.activities
        ),
        *partial_sums(
            miles_col,
            col("distance_walking_running"),
            activity_type == vocabulary.RUNNING,
        ),
        *partial_sums(
            ascent_col, col("elevation_ascended"), activity_type == vocabulary.RUNNING
        ),
    ]
