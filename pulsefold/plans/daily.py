"""Build the daily summary of sleep, measurements and workouts per subject and day.

The plan consists of two aggregations, one join on subject and day, and one window per subject.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, try_divide

from pulsefold.functions.numbers import round_half_even, seconds_to_hours
from pulsefold.functions.sums import narrow_to_bigint, combine_partial_sums
from pulsefold.functions.times import week_ending, weekday_name
from pulsefold.operators.columns import ensure_columns, fill_zero
from pulsefold.plans.day_sums import (
    DAY_KEY,
    STAGE_SECONDS,
    aggregate_daily_records,
    aggregate_daily_workouts,
)
from pulsefold.plans.normalize import filter_by_min_date, timed
from pulsefold.schemas import health_record_schema, struct_of
from pulsefold.settings import DEFAULTS, RUNNING_COLUMNS, SLEEP_COLUMNS, Settings
from pulsefold.vocabulary import RESTING_HEART_RATE


def daily_summary(
    records: DataFrame, workouts: DataFrame | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per subject and day with any timed record, from `settings.min_date` onward.

    Days with only workouts are excluded. Missing record metrics are null. Missing workout metrics
    are 0, including when `workouts` is not given. Minute totals that overflow a bigint are null,
    as are their flags.
    """
    daily_metrics = add_record_metrics(
        aggregate_daily_records(filter_by_min_date(records, settings), settings),
        settings,
    )
    workout_metrics = None
    if workouts is not None:
        workout_metrics = compute_workout_metrics(
            aggregate_daily_workouts(filter_by_min_date(workouts, settings), settings),
            settings,
        )
    return build_daily_summary(
        attach_workout_metrics(daily_metrics, workout_metrics, settings), settings
    )


def build_daily_summary(
    daily_metrics: DataFrame, settings: Settings, *extra_columns: str
) -> DataFrame:
    """Build the daily table from record and workout metrics, passing through `extra_columns`."""
    enriched = add_activity_flags(
        add_next_night_sleep(add_row_totals(daily_metrics, settings=settings)), settings
    )
    schema_columns = [f"`{name}`" for name in health_record_schema(settings).names]
    return enriched.withColumns(_calendar_columns()).selectExpr(
        *schema_columns, *extra_columns
    )


def date_spine(records: DataFrame) -> DataFrame:
    """Return the distinct subject-day pairs that have a timed record of any type."""
    return timed(records).select(*DAY_KEY).distinct()


def add_record_metrics(sums: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add hours per sleep stage and the configured metrics to `aggregate_daily_records` output."""
    return sums.withColumns(_record_metric_columns(settings))


def compute_workout_metrics(
    sums: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive minutes, running distance and ascent from daily workout sums, using 0 if missing."""
    return fill_zero(
        sums.withColumns(_workout_metric_columns(settings)), RUNNING_COLUMNS
    )


def attach_record_metrics(spine: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left-join `metrics` to the date spine on subject and day; unmatched days get nulls."""
    return spine.join(metrics, list(DAY_KEY), "left")


def attach_workout_metrics(
    daily_metrics: DataFrame,
    workout_metrics: DataFrame | None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Left-join the output of `compute_workout_metrics`; days without workouts get zeros."""
    columns = settings.workout_columns
    if workout_metrics is None:
        return ensure_columns(
            daily_metrics,
            struct_of([health_record_schema(settings)[name] for name in columns]),
        )
    # Fill only unmatched days with 0. A null metric on a matched day indicates overflow.
    joined = daily_metrics.join(
        workout_metrics.withColumn("has_workouts", lit(True)), list(DAY_KEY), "left"
    )
    filled_columns = {name: expr(f"if(has_workouts, `{name}`, 0)") for name in columns}
    return joined.withColumns(filled_columns).drop("has_workouts")


def add_row_totals(
    daily_metrics: DataFrame,
    total_columns: Sequence[str] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add the given total columns (all by default). A total is null if any input is null."""

    def build_total_expr(name: str) -> str:
        operands = [f"`{column}`" for column in settings.totals[name]]
        if name == "TotalWorkoutMinutes":
            return f"try_cast({' + '.join(['0BD', *operands])} AS bigint) AS {name}"
        return f"{' + '.join(operands)} AS {name}"

    return daily_metrics.selectExpr(
        "*", *map(build_total_expr, total_columns or settings.totals)
    )


def add_next_night_sleep(daily_metrics: DataFrame) -> DataFrame:
    """Add the sleep columns from the subject's next row, regardless of any gap in dates."""
    window_clause = "OVER (PARTITION BY subject_id ORDER BY end_date)"
    lead_exprs = [
        f"lead({name}) {window_clause} AS {name}NextNight" for name in SLEEP_COLUMNS
    ]
    return daily_metrics.selectExpr("*", *lead_exprs)


def add_activity_flags(
    daily_metrics: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add a 0/1 flag for each tracked activity and one for any of them."""
    flags = [
        f"bigint(`{minutes}` > 0) AS `{name}`"
        for name, minutes in settings.flags.items()
    ]
    return daily_metrics.selectExpr("*", *flags)


def order_by_date(daily: DataFrame) -> DataFrame:
    """Sort the daily table by subject and date for display. No computation relies on this order."""
    return daily.orderBy("subject_id", "EndDate")


@cache
def _record_metric_columns(settings: Settings) -> dict[str, Column]:
    columns = {
        hours_col: seconds_to_hours(col(seconds_col))
        for hours_col, seconds_col in zip(SLEEP_COLUMNS, STAGE_SECONDS)
    }
    for metric in settings.metrics:
        value = combine_partial_sums(metric.column)
        if metric.type == RESTING_HEART_RATE and settings.resting_heart_rate == "mean":
            value = try_divide(value, "resting_readings")
        columns[metric.column] = round_half_even(value) if metric.whole else value
    return columns


@cache
def _workout_metric_columns(settings: Settings) -> dict[str, Column]:
    minute_columns = {
        activity.minutes: narrow_to_bigint(col(activity.minutes))
        for activity in settings.activities
    }
    return minute_columns | {
        name: combine_partial_sums(name) for name in RUNNING_COLUMNS
    }


@cache
def _calendar_columns() -> dict[str, Column]:
    day = col("end_date")
    return {
        "EndDate": day,
        "Weekday": weekday_name(day),
        "WeekEndingDate": week_ending(day),
    }
