"""The four report tables loaded alongside the daily table during a refresh."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, when

from pulsefold.functions.sums import narrow_to_bigint, wide_sum
from pulsefold.functions.text import relabel
from pulsefold.operators.columns import filter_from_date
from pulsefold.operators.quantiles import five_number_summary
from pulsefold.plans.day_sums import DAY_KEY
from pulsefold.plans.normalize import filter_by_type, timed
from pulsefold.schemas import REGIMEN_BOXPLOTS
from pulsefold.settings import DEFAULTS, Settings
from pulsefold.vocabulary import ACTIVITY_LABELS, STRENGTH

ACTIVITY_DAY_KEY = (*DAY_KEY, "workout_activity_type")
REGIMENS = ("A", "B")


def duration_by_activity(workouts: DataFrame) -> DataFrame:
    """Sum minutes per subject, day and activity, for all activities and dates.

    Totals that overflow a bigint become null.
    """
    return aggregate_durations(workouts).withColumn(
        "duration", narrow_to_bigint(col("duration"))
    )


def aggregate_durations(workouts: DataFrame) -> DataFrame:
    """Sum minutes per subject, day and activity, keeping a wide type for further aggregation."""
    return (
        timed(workouts)
        .filter("workout_activity_type IS NOT NULL")
        .groupBy(*ACTIVITY_DAY_KEY)
        .agg(wide_sum(col("duration")).alias("duration"))
    )


def label_activities(df: DataFrame) -> DataFrame:
    """Map activity types to their report labels."""
    activity_column = "workout_activity_type"
    return df.withColumn(
        activity_column, relabel(col(activity_column), ACTIVITY_LABELS)
    )


def workouts_grouped(workouts: DataFrame) -> DataFrame:
    """Return `duration_by_activity` with report labels applied after grouping."""
    return label_activities(duration_by_activity(workouts))


def vo2max_series(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the subject, day and value of `settings.series_type` records with valid timestamps.

    Duplicates and records with unparseable values are kept.
    """
    return filter_by_type(timed(records), settings.series_type).select(
        *DAY_KEY, "value"
    )


def restrict_to_reported_weeks(settings: Settings = DEFAULTS) -> Settings:
    """Return settings whose `min_date` excludes days before the first sleep box plot week."""
    return replace(
        settings, min_date=max(settings.min_date, settings.weeks_after - timedelta(5))
    )


def sleep_boxplots(daily: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute nightly sleep box plots per subject and week; weeks without totals yield nulls."""
    reported_days = filter_from_date(
        daily, "WeekEndingDate", settings.weeks_after, inclusive=False
    )
    return five_number_summary(
        reported_days, ["subject_id", "WeekEndingDate"], "TotalSleepHours"
    )


def regimen_boxplots(daily: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute box plots of daily strength-training minutes by regimen, two rows per subject."""
    strength_columns = [
        col(activity.minutes)
        for activity in settings.activities
        if activity.type == STRENGTH
    ]
    daily = daily.withColumn(
        "StrengthTrainingMinutes", strength_columns[0] if strength_columns else lit(0)
    )
    regimen_minutes = strength_minutes_by_regimen(daily, settings.regimen_cutoff)
    summary = five_number_summary(regimen_minutes, ["subject_id", "Regimen"], "minutes")
    return summary.selectExpr(*REGIMEN_BOXPLOTS.names)


def strength_minutes_by_regimen(daily: DataFrame, cutoff: date | Column) -> DataFrame:
    """Explode each day by `Regimen`, setting `minutes` only on that regimen's training days.

    The null rows keep a regimen in the report even if the subject never trained under it.
    """
    matches_regimen = col("Regimen") == regimen_of_day(cutoff)
    return daily.withColumn("Regimen", explode(lit(list(REGIMENS)))).withColumn(
        "minutes", when(matches_regimen, col("StrengthTrainingMinutes"))
    )


def regimen_of_day(cutoff: date | Column) -> Column:
    """Label strength-training days `A` before `cutoff` and `B` on or after it; others are null."""
    regimen = when(col("EndDate") < cutoff, REGIMENS[0]).otherwise(REGIMENS[1])
    return when(expr("StrengthTrainingMinutes > 0"), regimen)


def regimen_days(daily: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return strength-training days labelled with their `Regimen`."""
    labelled = daily.withColumn("Regimen", regimen_of_day(settings.regimen_cutoff))
    return labelled.filter("Regimen IS NOT NULL")


def cohort_summary(daily: DataFrame, column: str) -> DataFrame:
    """Compute the five-number summary of `column` per subject over the given daily rows."""
    return five_number_summary(daily, ["subject_id"], column)


def union_cohorts(
    first: DataFrame, second: DataFrame, labels: Sequence[str] = REGIMENS
) -> DataFrame:
    """Union two `cohort_summary` results for comparison, labelling each in `Regimen`."""
    return first.withColumn("Regimen", lit(labels[0])).unionByName(
        second.withColumn("Regimen", lit(labels[1]))
    )
