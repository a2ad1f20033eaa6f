"""Queries that run a load job end to end and read back its output.

Incremental jobs load twice: an initial load of the input as of a cutoff time, then a second load
that catches up with the full input.
"""

import json
import uuid
from dataclasses import replace
from datetime import UTC, datetime
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pulsefold.jobs.config import ExportSource, RefreshConfig, settings_from_mapping
from pulsefold.jobs.daily_store import DailyStore
from pulsefold.jobs.erasure import SubjectStore, expired_subjects
from pulsefold.jobs.record_store import RecordStore
from pulsefold.jobs.refresh import Refresh
from pulsefold.jobs.subject_refresh import SubjectTables
from pulsefold.queries.inputs import Inputs
from pulsefold.sinks.targets import Target, catalog_targets, folder_targets
from pulsefold.sources.tables import table_path
from pulsefold.storage import make_unique_path

NEW_YEAR_CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)
MID_DECEMBER_CUTOFF = datetime(2024, 12, 15, tzinfo=UTC)
STEPS_AND_CYCLING_SETTINGS_FILE = (
    resources.files(__package__) / "steps_and_cycling.json"
)


def refresh_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all five tables from each subject's latest export and return the daily table."""
    refresh = Refresh(
        spark, _build_refresh_config(data_dir, _build_file_targets(spark, output_dir))
    )
    refresh.run()
    return refresh.read("health_record")


def configured_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings_file: Traversable = STEPS_AND_CYCLING_SETTINGS_FILE,
) -> DataFrame:
    """Rebuild the five tables for the metrics, activities and series configured in a JSON file.

    Returns the daily table with each day's row count from the series table.
    """
    settings = settings_from_mapping(
        json.loads(settings_file.read_text(encoding="utf-8"))
    )
    config = replace(
        _build_refresh_config(data_dir, _build_file_targets(spark, output_dir)),
        settings=settings,
    )
    refresh = Refresh(spark, config)
    refresh.run()
    series = refresh.read("vo2max").groupBy(
        "subject_id", col("end_date").alias("EndDate")
    )
    counts = series.agg(expr("count(*) AS series_readings"))
    daily = refresh.read("health_record").join(
        counts, ["subject_id", "EndDate"], "left"
    )
    return daily.fillna({"series_readings": 0})


def refresh_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int = 2,
) -> DataFrame:
    """Interrupt a refresh after `stop_after` tables, resume it, and return all control totals."""
    config = _build_refresh_config(data_dir, _build_file_targets(spark, output_dir))
    interrupted = Refresh(spark, config)
    for table_key in interrupted.pending()[:stop_after]:
        interrupted.load(table_key)
    resumed = Refresh(spark, config, interrupted.run_folder)
    resumed.run()
    return resumed.control_totals()


def load_warehouse(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Truncate and load the five tables in a catalog `namespace` and return control totals.

    Supports any warehouse registered as a catalog in the session. If `namespace` is omitted, a
    new one is created in the current catalog, with its files in the shared directory.
    """
    if namespace is None:
        namespace = f"health_{uuid.uuid4().hex}"
        location = make_unique_path(spark, "warehouse")
        spark.sql(f"CREATE NAMESPACE {namespace} LOCATION {{folder}}", folder=location)
    refresh = Refresh(
        spark, _build_refresh_config(data_dir, catalog_targets(namespace))
    )
    refresh.run()
    return refresh.control_totals()


def refresh_changed_subjects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_at: datetime = NEW_YEAR_CUTOFF,
) -> DataFrame:
    """Load the five tables, then incrementally reload only the subjects with a newer export.

    Returns the daily table with each row's source archive and run number (1 or 2).
    """
    archives = Inputs(spark, data_dir).archives
    tables = SubjectTables(spark, output_dir or make_unique_path(spark, "tables"))
    tables.refresh(archives.filter(col("modified_at") < first_load_at), run=1)
    tables.refresh(archives, run=2)
    return tables.read_with_source("health_record")


def merge_late_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_at: datetime = NEW_YEAR_CUTOFF,
) -> DataFrame:
    """Load the daily table, merge late-arriving data into it, and report each row's changes."""
    inputs = Inputs(spark, data_dir)
    store = DailyStore(spark, output_dir or make_unique_path(spark, "daily"))
    before_cutoff = col("received_at") < first_load_at
    store.merge(
        inputs.raw_records.filter(before_cutoff),
        inputs.raw_workouts.filter(before_cutoff),
        batch_id=1,
    )
    store.merge(
        inputs.raw_records.filter(~before_cutoff),
        inputs.raw_workouts.filter(~before_cutoff),
        batch_id=2,
    )
    return store.read_with_changes(batch_id=2)


def backfill_record_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_at: datetime = MID_DECEMBER_CUTOFF,
) -> DataFrame:
    """Load records by month, backfill only the `first_load_at` month, and return the inventory."""
    raw_records = Inputs(spark, data_dir).raw_records
    store = RecordStore(spark, output_dir or make_unique_path(spark, "months"))
    store.load(raw_records.filter(col("received_at") < first_load_at))
    store.backfill(raw_records, first_load_at.date())
    return store.inventory()


def erase_subjects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention_days: int = 180,
) -> DataFrame:
    """Load seven tables, erase subjects inactive beyond `retention_days`, and return the audit."""
    inputs = Inputs(spark, data_dir)
    store = SubjectStore(spark, output_dir or make_unique_path(spark, "subjects"))
    store.load(inputs.raw_records, inputs.raw_workouts)
    return store.erase(
        expired_subjects(inputs.raw_records, inputs.raw_workouts, retention_days)
    )


def _build_file_targets(
    spark: SparkSession, output_dir: str | None
) -> dict[str, Target]:
    return folder_targets(output_dir or make_unique_path(spark, "tables"))


def _build_refresh_config(data_dir: str, targets: dict[str, Target]) -> RefreshConfig:
    return RefreshConfig(
        ExportSource(table=table_path(data_dir, "export_archives")), targets
    )
