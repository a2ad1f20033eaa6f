"""Queries that fit and apply a model."""

from pyspark.sql import DataFrame, SparkSession

from pulsefold.models import (
    activity_classifier,
    linear,
    regimens,
    sleep_forecast,
    sleep_staging,
    training_styles,
)
from pulsefold.plans.daily import daily_summary
from pulsefold.queries.inputs import Inputs
from pulsefold.settings import Settings


def regimen_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each subject's strength-training regimens from change points, not a fixed date."""
    return regimens.regimen_change_points(Inputs(spark, data_dir).daily)


def training_effect_on_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each training type's association with sleep, controlling for personal habits."""
    return linear.training_effect_on_sleep(Inputs(spark, data_dir).daily)


def estimate_vo2max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate VO2 max from resting heart rate, age and sex, including subjects with no reading."""
    inputs = Inputs(spark, data_dir)
    return linear.estimate_vo2max(inputs.records, inputs.subjects)


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-subject anomaly scores from daily sleep, resting heart rate and activity."""
    records = Inputs(spark, data_dir).records
    return linear.score_daily_anomalies(
        daily_summary(records, settings=Settings(resting_heart_rate="mean"))
    )


def predict_next_night_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-night sleep hours from the subject's current day and history."""
    return sleep_forecast.predict_next_night_sleep(Inputs(spark, data_dir).daily)


def classify_workout_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each workout's activity type from its measurements, including unlabeled workouts."""
    return activity_classifier.classify_workout_activity(
        Inputs(spark, data_dir).workouts
    )


def cluster_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subjects into five training styles by activity mix."""
    return training_styles.cluster_subjects(Inputs(spark, data_dir).workouts)


def stage_unspecified_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute core, deep and REM segments for unstaged nights based on staged nights."""
    return sleep_staging.stage_unspecified_sleep(Inputs(spark, data_dir).records)


def estimated_sleep_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hours per sleep stage for unstaged nights, which the daily table leaves empty."""
    return sleep_staging.estimated_sleep_totals(
        stage_unspecified_sleep(spark, data_dir)
    )
