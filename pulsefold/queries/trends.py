"""Queries for aggregates and correlations over the daily table."""

from pyspark.sql import DataFrame, SparkSession

from pulsefold.plans import trends
from pulsefold.queries.inputs import Inputs


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily table by week, with the week-over-week change in training."""
    return trends.weekly_summary(Inputs(spark, data_dir).daily)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sleep, calories and training by weekday, per subject and overall."""
    return trends.weekday_profile(Inputs(spark, data_dir).daily)


def exercise_and_next_night_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare next-night sleep after days with and without each type of training."""
    return trends.exercise_and_next_night_sleep(Inputs(spark, data_dir).daily)


def daily_metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-subject correlations between sleep, heart rate, calories and training."""
    return trends.daily_metric_correlations(Inputs(spark, data_dir).daily)


def filled_daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous daily series per subject, filling short gaps in sleep and calories."""
    return trends.filled_daily_calendar(Inputs(spark, data_dir).daily_without_workouts)
