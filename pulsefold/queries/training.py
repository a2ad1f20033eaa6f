"""Queries about training over time."""

from pyspark.sql import DataFrame, SparkSession

from pulsefold.plans import training
from pulsefold.queries.inputs import Inputs


def regimen_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each subject's daily strength minutes differ significantly between regimens."""
    return training.regimen_effect(Inputs(spark, data_dir).daily)


def rolling_training_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day and 28-day training load, and sleep, per subject and day."""
    return training.rolling_training_load(Inputs(spark, data_dir).daily)


def exercise_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each subject's streaks of consecutive training days and flag the longest."""
    return training.exercise_streaks(Inputs(spark, data_dir).daily)


def running_personal_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with a new personal best in running distance, duration or elevation gain."""
    return training.running_personal_bests(Inputs(spark, data_dir).daily)


def fitness_and_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's daily fitness (long-term load) and fatigue (short-term load)."""
    return training.fitness_and_fatigue(Inputs(spark, data_dir).daily)
