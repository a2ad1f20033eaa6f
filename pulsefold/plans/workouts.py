"""Workout-level analyses: statistics, metadata, heart rate and duplicate detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, trunc, try_divide, when

from pulsefold.functions.entries import deduplicate_entries
from pulsefold.functions.numbers import parse_number
from pulsefold.functions.sums import exact_sum, narrow_to_bigint, wide_sum
from pulsefold.functions.text import split_quantity
from pulsefold.operators.columns import with_pushdown_barrier, select_category
from pulsefold.operators.overlaps import overlap_groups
from pulsefold.operators.quantiles import large_group_quantiles
from pulsefold.plans.daily import (
    add_activity_flags,
    add_row_totals,
    compute_workout_metrics,
)
from pulsefold.plans.day_sums import DAY_KEY, aggregate_daily_workouts
from pulsefold.plans.normalize import timed
from pulsefold.plans.reports import label_activities
from pulsefold.settings import DEFAULTS
from pulsefold.vocabulary import RUNNING, TRACKED_ACTIVITIES

WORKOUT_KEY = ("subject_id", "workout_activity_type", "start_instant", "end_instant")
STARTED_AT = "timestamp_seconds(start_instant) AS started_at"
ENDED_AT = "timestamp_seconds(end_instant) AS ended_at"


def daily_workout_metrics(workouts: DataFrame) -> DataFrame:
    """Compute the daily training columns from workouts only, plus untracked activity minutes."""
    is_tracked = col("workout_activity_type").isin(*TRACKED_ACTIVITIES)
    other_duration = when(is_tracked, 0).otherwise(expr("coalesce(duration, 0)"))
    other_minutes = narrow_to_bigint(wide_sum(other_duration)).alias("OtherMinutes")
    daily = compute_workout_metrics(
        aggregate_daily_workouts(workouts, DEFAULTS, other_minutes)
    )
    return add_activity_flags(
        add_row_totals(daily, ["TotalWorkoutMinutes"])
    ).selectExpr(
        *DAY_KEY,
        *DEFAULTS.totals["TotalWorkoutMinutes"],
        "OtherMinutes",
        "RunningMiles",
        "RunningMetersAscended",
        "TotalWorkoutMinutes",
        "Exercised",
    )


def workout_statistic_totals(parsed_workouts: DataFrame) -> DataFrame:
    """Aggregate each statistic type by subject, activity and unit."""
    keys = ["subject_id", "workout_activity_type"]
    return (
        timed(parsed_workouts)
        .select(*keys, inline(deduplicate_entries(col("statistics"), "type")))
        .withColumn("amount", parse_number(col("sum")))
        .groupBy(*keys, expr("type AS statistic_type"), "unit")
        .agg(
            expr("count(*) AS workouts"),
            expr("count(amount) AS measured"),
            exact_sum(col("amount")).alias("total"),
            expr("max(amount) AS maximum"),
        )
    )


def workout_metadata_quantities(parsed_workouts: DataFrame) -> DataFrame:
    """Explode metadata to one row per workout and key, parsing `1225 cm` into amount and unit."""
    keys = ["subject_id", "workout_activity_type", "start_datetime"]
    entries = inline(deduplicate_entries(col("metadata"), "key"))
    amount, unit = split_quantity(col("raw_value"))
    return (
        parsed_workouts.select(*keys, entries.alias("metadata_key", "raw_value"))
        .withColumn("amount", parse_number(amount))
        .withColumn("unit", when(expr("amount IS NOT NULL"), unit))
    )


def monthly_running_pace(
    parsed_workouts: DataFrame, unit_factors: DataFrame
) -> DataFrame:
    """Compute distance (km) and pace (min/km) by subject and month, applying unit conversions.

    Only runs with both a positive distance and a positive duration in known units are included.
    """

    def select_factors(
        base_unit: str, unit_column: str, factor_column: str
    ) -> DataFrame:
        convertible = unit_factors.filter(col("base_unit") == base_unit)
        return convertible.selectExpr(
            f"unit AS {unit_column}", f"factor AS {factor_column}"
        )

    keys = ["subject_id", "month_start"]
    runs = select_category(
        timed(parsed_workouts), "workout_activity_type", RUNNING
    ).withColumns(
        {
            "month_start": trunc("end_date", "month"),
            "time": parse_number(col("raw_duration")),
            "distance_unit": col("raw_distance.unit"),
            "distance": parse_number(col("raw_distance.sum")),
        }
    )
    return (
        with_pushdown_barrier(runs, "time", "distance")
        .filter("time > 0 AND distance > 0")
        .groupBy(*keys, "duration_unit", "distance_unit")
        .agg(
            expr("count(*) AS runs"),
            expr("sum(time) AS time"),
            expr("sum(distance) AS distance"),
        )
        .join(select_factors("min", "duration_unit", "to_minutes"), "duration_unit")
        .join(select_factors("m", "distance_unit", "to_meters"), "distance_unit")
        .groupBy(*keys)
        .agg(
            expr("sum(runs) AS runs"),
            expr("sum(distance * to_meters) / 1000 AS kilometers"),
            expr("sum(time * to_minutes) AS minutes"),
        )
        .withColumn("minutes_per_kilometer", try_divide("minutes", "kilometers"))
    )


def activity_rollup(workouts: DataFrame) -> DataFrame:
    """Aggregate workouts by month and activity, with all subtotals and a grand total.

    Each row has the workout count, distinct subject count, total minutes and median duration.
    """
    labeled = label_activities(
        timed(workouts).filter("workout_activity_type IS NOT NULL")
    )
    grouping_sets_expr = """
        explode(array(
            struct('month_activity' AS rollup_level, month_start, workout_activity_type),
            struct('month' AS rollup_level, month_start, NULL AS workout_activity_type),
            struct('activity' AS rollup_level, NULL AS month_start, workout_activity_type),
            struct('all' AS rollup_level, NULL AS month_start, NULL AS workout_activity_type)
        )) AS cell
    """
    exploded = labeled.withColumn("month_start", trunc("end_date", "month")).selectExpr(
        grouping_sets_expr, "subject_id", "double(duration) AS length", "duration"
    )
    totals = exploded.groupBy("cell").agg(
        expr("count(*) AS workouts"),
        expr("count(DISTINCT subject_id) AS subjects"),
        narrow_to_bigint(wide_sum(col("duration"))).alias("minutes"),
    )
    medians = large_group_quantiles(
        exploded, ["cell"], "length", {"median_minutes": 0.5}
    )
    return totals.join(medians, "cell", "left").select(
        "cell.*", "workouts", "subjects", "minutes", "median_minutes"
    )


def overlapping_workout_groups(parsed_workouts: DataFrame) -> DataFrame:
    """Group duplicate intervals logged by multiple apps for one session and flag the primary.

    Intervals are grouped if they overlap by at least half of the longer one, directly or
    transitively. The primary interval is the longest, with ties broken by earliest start.
    """
    intervals = (
        parsed_workouts.filter("end_instant > start_instant")
        .groupBy("subject_id", "start_instant", "end_instant")
        .agg(expr("count(*) AS copies"))
    )
    members = overlap_groups(intervals, ["subject_id"]).withColumn(
        "precedence",
        expr("struct(start_instant - end_instant AS shortness, start_instant)"),
    )
    groups = members.groupBy("overlap_group").agg(
        expr("count(*) AS group_size"),
        expr("timestamp_seconds(min(start_instant)) AS group_started_at"),
        expr("timestamp_seconds(max(end_instant)) AS group_ended_at"),
        expr("min(precedence) AS primary"),
    )
    return members.join(groups, "overlap_group").selectExpr(
        "subject_id",
        STARTED_AT,
        ENDED_AT,
        "copies",
        "group_size",
        "group_started_at",
        "group_ended_at",
        "precedence = primary AS is_primary",
    )
