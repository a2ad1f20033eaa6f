"""Queries that show the input and output of one parsing or rounding rule, for tracing values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds

from pulsefold import vocabulary
from pulsefold.functions import entries, numbers, sleep, text, times
from pulsefold.operators import columns
from pulsefold.plans.daily import date_spine
from pulsefold.queries.inputs import Inputs
from pulsefold.settings import DEFAULTS


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the source and ingestion columns from raw records and rename the timestamp columns."""
    return columns.project_columns(
        Inputs(spark, data_dir).raw_records,
        drop=["source_name", "source_version", "received_at"],
        rename={"start_date": "start_datetime", "end_date": "end_datetime"},
    )


def strip_type_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's type with and without its prefix."""
    short_type = text.strip_type_prefix(col("type"), len(vocabulary.RECORD_TYPE_PREFIX))
    return _select_record_fields(spark, data_dir, "type", short_type=short_type)


def is_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each record's value is one of the six sleep stages."""
    return _select_record_fields(
        spark, data_dir, "value", is_sleep=sleep.is_sleep(col("value"))
    )


def decode_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's value as a raw string and as a decoded number."""
    return _select_record_fields(
        spark, data_dir, "value", number=numbers.decode_value(col("value"))
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's end time as a raw string, a wall-clock time and an instant."""
    raw_end = col("end_date")
    instant = timestamp_seconds(times.parse_epoch_seconds(raw_end))
    return _select_record_fields(
        spark,
        data_dir,
        "end_date",
        wall_clock=times.parse_timestamp(raw_end),
        instant=instant,
    )


def shift_sleep_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's end time, shifted forward for sleep records."""
    end_time = times.parse_timestamp(col("end_date"))
    sleep_flag = sleep.is_sleep(col("value"))
    shifted = sleep.shift_sleep_time(end_time, sleep_flag, DEFAULTS.sleep_shift_hours)
    return _select_record_fields(
        spark, data_dir, "value", "end_date", end_datetime=shifted
    )


def elapsed_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's elapsed time in seconds."""
    elapsed = times.elapsed_seconds(col("start_date"), col("end_date"))
    return _select_record_fields(
        spark, data_dir, "start_date", "end_date", elapsed_seconds=elapsed
    )


def local_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's local end date, before any sleep shift."""
    end_date = times.local_date(times.parse_local_seconds(col("end_date")))
    return _select_record_fields(spark, data_dir, "end_date", local_date=end_date)


def sleep_as_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's value, unit and elapsed time, with sleep converted to seconds."""
    records = Inputs(spark, data_dir).records
    return records.select("subject_id", "raw_value", "elapsed_seconds", "value", "unit")


def seconds_to_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sleep record's duration in seconds and in hours."""
    sleep_records = Inputs(spark, data_dir).records.filter(
        sleep.is_sleep(col("raw_value"))
    )
    durations = sleep_records.selectExpr("subject_id", "raw_value", "value AS seconds")
    return durations.withColumn("hours", numbers.seconds_to_hours(col("seconds")))


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday name for each date on which a subject has records."""
    dates = date_spine(Inputs(spark, data_dir).records)
    return dates.withColumn("Weekday", times.weekday_name(col("end_date")))


def week_ending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-ending Sunday for each date on which a subject has records."""
    dates = date_spine(Inputs(spark, data_dir).records)
    return dates.withColumn("WeekEndingDate", times.week_ending(col("end_date")))


def workout_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance statistic selected for each workout."""
    entry = entries.workout_statistic(col("statistics"), vocabulary.DISTANCE_STATISTIC)
    return _select_workout_fields(
        spark, data_dir, distance=entry["sum"], unit=entry["unit"]
    )


def workout_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elevation metadata entry selected for each workout."""
    return _select_workout_fields(spark, data_dir, elevation=_get_elevation_value())


def split_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each workout's elevation entry into amount and unit."""
    amount, unit = text.split_quantity(_get_elevation_value())
    return _select_workout_fields(
        spark, data_dir, elevation=_get_elevation_value(), amount=amount, unit=unit
    )


def elevation_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each workout's elevation entry to meters."""
    meters = numbers.elevation_meters(text.split_quantity(_get_elevation_value())[0])
    return _select_workout_fields(
        spark, data_dir, elevation=_get_elevation_value(), meters=meters
    )


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workout's duration raw, rounded to an integer and rounded to one decimal."""
    duration = numbers.parse_number(col("duration"))
    whole = numbers.round_half_even(duration)
    tenths = numbers.round_half_even(duration, 1)
    return _select_workout_fields(
        spark, data_dir, "duration", whole=whole, tenths=tenths
    )


def relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workout's activity type and its report label."""
    activities = Inputs(spark, data_dir).workouts.select(
        "subject_id", "workout_activity_type"
    )
    label = text.relabel(col("workout_activity_type"), vocabulary.ACTIVITY_LABELS)
    return activities.withColumn("label", label)


def _get_elevation_value() -> Column:
    return entries.workout_metadata(col("metadata"), vocabulary.ELEVATION_KEY)["value"]


def _select_record_fields(
    spark: SparkSession, data_dir: str, *raw_cols: str, **derived_cols: Column
) -> DataFrame:
    records = Inputs(spark, data_dir).raw_records.withColumns(derived_cols)
    return records.select("subject_id", *raw_cols, *derived_cols)


def _select_workout_fields(
    spark: SparkSession, data_dir: str, *raw_cols: str, **derived_cols: Column
) -> DataFrame:
    workouts = Inputs(spark, data_dir).raw_workouts.withColumns(derived_cols)
    return workouts.select("subject_id", "start_date", *raw_cols, *derived_cols)
