"""Queries across all measurement types."""

from pyspark.sql import DataFrame, SparkSession

from pulsefold.plans import metrics
from pulsefold.queries.inputs import Inputs


def daily_metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, total, mean and range of each record type by subject and day."""
    return metrics.daily_metric_totals(Inputs(spark, data_dir).records)


def metric_five_number_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact five-number summary of each measurement type across all subjects."""
    return metrics.metric_five_number_summary(Inputs(spark, data_dir).records)


def approx_metric_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast, approximate weekly box plots per measurement type across all subjects."""
    return metrics.approx_metric_boxplots(Inputs(spark, data_dir).records)


def approx_active_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct subjects per record type, weekly and over the trailing four weeks."""
    return metrics.approx_active_subjects(Inputs(spark, data_dir).records)


def daily_totals_in_base_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily energy and training totals in base units for comparison across regions."""
    inputs = Inputs(spark, data_dir)
    return metrics.daily_totals_in_base_units(
        inputs.records, inputs.workouts, inputs.unit_factors
    )


def hourly_active_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active energy burned per hour, without summing across devices."""
    return metrics.hourly_active_energy(Inputs(spark, data_dir).records)
