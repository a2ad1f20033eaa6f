"""Queries over individual workouts."""

from pyspark.sql import DataFrame, SparkSession

from pulsefold.plans import heart_rate, workouts
from pulsefold.queries.inputs import Inputs


def daily_workout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily training metrics from workouts alone, so days without records are kept."""
    return workouts.daily_workout_metrics(Inputs(spark, data_dir).workouts)


def workout_statistic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each statistic, such as energy or cycling distance, per subject and activity."""
    return workouts.workout_statistic_totals(Inputs(spark, data_dir).workouts)


def workout_metadata_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse workout metadata, such as elevation gain and temperature, into amounts and units."""
    return workouts.workout_metadata_quantities(Inputs(spark, data_dir).workouts)


def monthly_running_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each runner's monthly kilometers and pace, normalizing device units."""
    inputs = Inputs(spark, data_dir)
    return workouts.monthly_running_pace(inputs.workouts, inputs.unit_factors)


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up workout counts, subject counts and minutes by month and activity, with subtotals."""
    return workouts.activity_rollup(Inputs(spark, data_dir).workouts)


def workout_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workout with the heart rate measured during it."""
    inputs = Inputs(spark, data_dir)
    return heart_rate.workout_heart_rate(inputs.records, inputs.workouts)


def heart_rate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each workout's time in five zones of the subject's age-predicted max heart rate."""
    inputs = Inputs(spark, data_dir)
    return heart_rate.heart_rate_zones(inputs.records, inputs.workouts, inputs.subjects)


def heart_rate_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in heart rate during the minute after each workout."""
    inputs = Inputs(spark, data_dir)
    return heart_rate.heart_rate_recovery(inputs.records, inputs.workouts)


def overlapping_workout_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group workouts that multiple apps logged for the same session and mark which to keep."""
    return workouts.overlapping_workout_groups(Inputs(spark, data_dir).workouts)
