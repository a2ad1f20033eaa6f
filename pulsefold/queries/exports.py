"""Queries that select, validate, extract and compare export archives."""

from pyspark.sql import DataFrame, SparkSession

from pulsefold.jobs.extraction import stage_latest_exports, make_staging_writer
from pulsefold.plans import snapshots, vitals
from pulsefold.queries.inputs import Inputs
from pulsefold.sources import exports
from pulsefold.storage import make_unique_path, store


def latest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's latest export archive, using only the file listing."""
    return exports.latest_exports(Inputs(spark, data_dir).archives)


def validate_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check whether a refresh can read each input file. Write corrupt ones to `quarantine`."""
    target_dir = output_dir or make_unique_path(spark, "validate-archives")
    archives = Inputs(spark, data_dir).archives
    results = store(exports.validate_archives(archives), f"{target_dir}/checked")
    corrupt = results.filter("status NOT IN ('ok', 'ignored')")
    store(corrupt.drop("record_count", "workout_count"), f"{target_dir}/quarantine")
    return results.drop("modified_at", "detail")


def read_export_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the top-level XML elements of every export. Unreadable exports go to `quarantine`."""
    staging_writer = make_staging_writer(
        output_dir or make_unique_path(spark, "elements")
    )
    staged = exports.read_export_archives(
        Inputs(spark, data_dir).archives, staging_writer
    )
    return staged.filter("element IS NOT NULL").select(
        "path", "subject_id", "element.*"
    )


def scan_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read raw records from each subject's latest export. Unreadable files go to `quarantine`."""
    staging_dir = output_dir or make_unique_path(spark, "scan")
    return exports.scan_records(
        stage_latest_exports(Inputs(spark, data_dir).archives, staging_dir)
    )


def scan_workouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read raw workouts from each subject's latest export. Unreadable files go to `quarantine`."""
    staging_dir = output_dir or make_unique_path(spark, "scan")
    return exports.scan_workouts(
        stage_latest_exports(Inputs(spark, data_dir).archives, staging_dir)
    )


def blood_pressure_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return paired blood pressure readings from each subject's latest export.

    Unreadable exports go to `quarantine`.
    """
    archives = Inputs(spark, data_dir).archives
    staging_writer = make_staging_writer(
        output_dir or make_unique_path(spark, "correlations")
    )
    correlations = exports.scan_correlations(
        archives, exports.latest_exports(archives), staging_writer
    )
    return vitals.blood_pressure_readings(correlations)


def export_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added or removed between each subject's last two readable exports."""
    return snapshots.export_snapshot_diff(Inputs(spark, data_dir).archives)


def record_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `record_history`, which tracks when each record was added or removed across exports."""
    history = snapshots.record_history(Inputs(spark, data_dir).archives)
    return store(
        history, f"{output_dir or make_unique_path(spark, 'history')}/record_history"
    )
