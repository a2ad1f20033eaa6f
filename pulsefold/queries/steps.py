"""Queries that expose the intermediate steps between normalized rows and the output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulsefold.operators import columns, quantiles
from pulsefold.plans import daily, reports
from pulsefold.plans.day_sums import (
    DAY_KEY,
    aggregate_daily_records,
    aggregate_daily_workouts,
)
from pulsefold.plans.normalize import filter_by_min_date, filter_by_type
from pulsefold.plans.vitals import daily_mean
from pulsefold.queries.inputs import Inputs
from pulsefold.schemas import RECORDS, WORKOUT_ESSENTIALS
from pulsefold.settings import DEFAULTS, RUNNING_COLUMNS, SLEEP_COLUMNS
from pulsefold.storage import materialize
from pulsefold.vocabulary import RESTING_HEART_RATE, VO2MAX

_ROW_KEY = ("subject_id", "EndDate")


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the workouts to the `WORKOUT_ESSENTIALS` schema."""
    return columns.conform_to_schema(
        Inputs(spark, data_dir).workouts, WORKOUT_ESSENTIALS
    )


def select_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the normalized records to resting heart rate."""
    return filter_by_type(
        Inputs(spark, data_dir).records, RESTING_HEART_RATE
    ).selectExpr(*RECORDS.names)


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the essential workout columns, filling null distances (but not durations) with 0."""
    return columns.fill_zero(
        conform_to_schema(spark, data_dir), ["distance_walking_running"]
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each subject has a timestamped record."""
    return daily.date_spine(Inputs(spark, data_dir).records)


def date_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date spine from the daily table's minimum date onward."""
    return daily.date_spine(filter_by_min_date(Inputs(spark, data_dir).records))


def daily_resting_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summed resting heart rate for each day with records."""
    return _compute_daily_record_metrics(spark, data_dir).select(
        *DAY_KEY, "AvgRestingHeartRateBPM"
    )


def daily_calories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active and basal calories, rounded to whole numbers, for each day with records."""
    return _compute_daily_record_metrics(spark, data_dir).select(
        *DAY_KEY, *DEFAULTS.totals["TotalCaloriesBurned"]
    )


def daily_workout_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes of the four tracked activities for each day with workouts."""
    return _compute_daily_workout_metrics(spark, data_dir).select(
        *DAY_KEY, *DEFAULTS.totals["TotalWorkoutMinutes"]
    )


def daily_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running distance and elevation gain for each day with workouts."""
    return _compute_daily_workout_metrics(spark, data_dir).select(
        *DAY_KEY, "RunningMiles", "RunningMetersAscended"
    )


def attach_record_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the date spine with mean VO2 max, a metric that only some days have."""
    vo2max_df = daily_mean(Inputs(spark, data_dir).records, VO2MAX, "vo2max")
    return daily.attach_record_metrics(date_spine(spark, data_dir), vo2max_df)


def attach_workout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the date spine with daily workout metrics, filling rest days with 0."""
    daily_df = daily.attach_workout_metrics(
        date_spine(spark, data_dir), _compute_daily_workout_metrics(spark, data_dir)
    )
    return daily_df.select(
        *DAY_KEY, *DEFAULTS.totals["TotalWorkoutMinutes"], *RUNNING_COLUMNS
    )


def row_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the daily table's three totals, each preceded by its component columns."""
    output_cols = [
        name
        for total, components in DEFAULTS.totals.items()
        for name in (*components, total)
    ]
    return Inputs(spark, data_dir).daily.select(*_ROW_KEY, *output_cols)


def next_night_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the daily table's sleep columns and their values from the next row."""
    next_night_cols = [f"{name}NextNight" for name in SLEEP_COLUMNS]
    return Inputs(spark, data_dir).daily.select(
        *_ROW_KEY, *SLEEP_COLUMNS, *next_night_cols
    )


def activity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the daily table's workout minutes and the flags derived from them."""
    flags = DEFAULTS.flags
    return Inputs(spark, data_dir).daily.select(*_ROW_KEY, *flags.values(), *flags)


def order_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table sorted by subject and date."""
    return daily.order_by_date(Inputs(spark, data_dir).daily)


def duration_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes per subject, day and activity, keeping the original activity names."""
    return reports.duration_by_activity(Inputs(spark, data_dir).workouts)


def five_number_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-number summary of nightly sleep per subject and week, for all weeks."""
    daily_df = Inputs(spark, data_dir).daily_without_workouts
    return quantiles.five_number_summary(
        daily_df, ["subject_id", "WeekEndingDate"], "TotalSleepHours"
    )


def regimen_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strength-training days, labeled with their regimen."""
    regimen_df = reports.regimen_days(Inputs(spark, data_dir).daily)
    return regimen_df.select(*_ROW_KEY, "StrengthTrainingMinutes", "Regimen")


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each subject's distribution of strength minutes over all strength-training days."""
    return reports.cohort_summary(
        regimen_days(spark, data_dir), "StrengthTrainingMinutes"
    )


def union_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize strength minutes per subject for each regimen and union the results."""
    regimen_df = materialize(regimen_days(spark, data_dir))
    first_cohort_df, second_cohort_df = (
        reports.cohort_summary(
            regimen_df.filter(col("Regimen") == regimen), "StrengthTrainingMinutes"
        )
        for regimen in reports.REGIMENS
    )
    return reports.union_cohorts(first_cohort_df, second_cohort_df)


def _compute_daily_record_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.add_record_metrics(
        aggregate_daily_records(Inputs(spark, data_dir).records)
    )


def _compute_daily_workout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.compute_workout_metrics(
        aggregate_daily_workouts(Inputs(spark, data_dir).workouts)
    )
