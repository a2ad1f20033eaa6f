"""Sleep analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from pulsefold.plans import sleep
from pulsefold.queries.inputs import Inputs


def daily_sleep_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nightly hours for all six stages, including time in bed and unstaged sleep."""
    return sleep.daily_sleep_stages(Inputs(spark, data_dir).records)


def sleep_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize sleep records into nights and naps, with sleep onset and wake times."""
    return sleep.sleep_sessions(Inputs(spark, data_dir).records)


def sleep_without_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nightly sleep without double-counting overlaps across devices or duplicate rows."""
    return sleep.sleep_without_overlap(Inputs(spark, data_dir).records)


def sleep_stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each subject's transitions between sleep stages."""
    return sleep.sleep_stage_transitions(Inputs(spark, data_dir).records)


def sleep_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's sleep timing, regularity and weekend delay."""
    return sleep.sleep_regularity(Inputs(spark, data_dir).records)


def sleep_outlier_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier nights, which fall outside the whiskers of the subject's sleep box plot."""
    return sleep.sleep_outlier_nights(Inputs(spark, data_dir).daily_without_workouts)


def cohort_sleep_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly box plot statistics of nightly sleep by cohort (sex and birth decade)."""
    inputs = Inputs(spark, data_dir)
    return sleep.cohort_sleep_boxplots(inputs.days_of_reported_weeks, inputs.subjects)
