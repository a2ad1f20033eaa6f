"""Queries that build the normalized and five output tables from synced records and workouts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, row_number

from pulsefold.plans import normalize, personal, reports
from pulsefold.queries.inputs import Inputs
from pulsefold.schemas import HEALTH_RECORD
from pulsefold.sinks import targets
from pulsefold.sinks.ordered_csv import read_ordered_csv, write_ordered_csv
from pulsefold.storage import make_unique_path


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed records, with sleep converted to seconds and assigned to its reporting date."""
    return normalize.normalize_records(Inputs(spark, data_dir).raw_records)


def normalize_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened, typed workouts with rounded duration, distance and elevation gain."""
    return normalize.normalize_workouts(Inputs(spark, data_dir).raw_workouts)


def daily_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the `health_record` table with daily sleep, heart rate, calories and training."""
    return _overwrite_output_table(
        Inputs(spark, data_dir).daily, "health_record", output_dir
    )


def workouts_grouped(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the `workouts_grouped` table with minutes per subject, day and activity."""
    minutes_df = reports.workouts_grouped(Inputs(spark, data_dir).workouts)
    return _overwrite_output_table(minutes_df, "workouts_grouped", output_dir)


def vo2max_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the `vo2max` table with every VO2 max reading and its date."""
    return _overwrite_output_table(
        reports.vo2max_series(Inputs(spark, data_dir).records), "vo2max", output_dir
    )


def sleep_boxplots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the `sleep_boxplots` table with nightly sleep statistics per subject and week."""
    boxplots_df = reports.sleep_boxplots(Inputs(spark, data_dir).days_of_reported_weeks)
    return _overwrite_output_table(boxplots_df, "sleep_boxplots", output_dir)


def regimen_boxplots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the `regimen_boxplots` table with strength-minute statistics per regimen."""
    boxplots_df = reports.regimen_boxplots(Inputs(spark, data_dir).daily)
    return _overwrite_output_table(boxplots_df, "regimen_boxplots", output_dir)


def overwrite_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the `workouts` table with the normalized workouts, in their declared schema."""
    return _overwrite_output_table(
        Inputs(spark, data_dir).workouts, "workouts", output_dir
    )


def personal_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table with per-subject settings and mean (not summed) resting heart rate."""
    inputs = Inputs(spark, data_dir)
    return personal.personal_daily_summary(
        inputs.raw_records, inputs.workouts, inputs.subjects
    )


def personal_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sleep and regimen box plots with per-subject settings."""
    daily_df = personal_daily_summary(spark, data_dir)
    return personal.personal_boxplots(daily_df, Inputs(spark, data_dir).subjects)


def ordered_daily_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the daily table to `daily_csv`, sorted by subject and date; return numbered rows."""
    path = f"{output_dir or make_unique_path(spark, 'export')}/daily_csv"
    daily_df = Inputs(spark, data_dir).daily
    write_ordered_csv(daily_df, path, ["subject_id", "EndDate"], mode="overwrite")
    day_number = row_number().over(
        Window.partitionBy("subject_id").orderBy("line_number")
    )
    return read_ordered_csv(spark, path, HEALTH_RECORD).select(
        # The CSV reader parses empty strings as null, but a subject ID is never null.
        expr("coalesce(subject_id, '') AS subject_id"),
        "EndDate",
        "line_number",
        day_number.cast("long").alias("day_number"),
        "TotalSleepHours",
        "TotalCaloriesBurned",
        "TotalWorkoutMinutes",
    )


def _overwrite_output_table(
    df: DataFrame, table_name: str, output_dir: str | None
) -> DataFrame:
    base_dir = output_dir or make_unique_path(df.sparkSession, "tables")
    return targets.overwrite_table(
        df, table_name, targets.folder_targets(base_dir, [table_name])
    )
