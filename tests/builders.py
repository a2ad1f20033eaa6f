"""Test data builders for input rows and export archives. All people and values are synthetic."""

import io
import os
import zipfile
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pulsefold.schemas import INPUT_TABLES
from pulsefold.storage import get_shared_folder

MEMBER = "apple_health_export/export.xml"
DISTANCE = "HKQuantityTypeIdentifierDistanceWalkingRunning"
ELEVATION = "HKElevationAscended"

RECORD_ATTRIBUTES = {
    "type": "type",
    "source_name": "sourceName",
    "source_version": "sourceVersion",
    "unit": "unit",
    "value": "value",
    "start_date": "startDate",
    "end_date": "endDate",
}
WORKOUT_ATTRIBUTES = {
    "workout_activity_type": "workoutActivityType",
    "duration": "duration",
    "duration_unit": "durationUnit",
    "start_date": "startDate",
    "end_date": "endDate",
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def format_export_timestamp(timestamp: str) -> str:
    """Complete `2024-12-30 08:00` to a time as exports write it; other text stays as it is."""
    return timestamp + {16: ":00 -0500", 19: " -0500"}.get(len(timestamp), "")


def record(kind: str, value, start: str, end: str | None = None, **overrides) -> dict:
    return {
        "subject_id": "ann",
        "type": f"HKQuantityTypeIdentifier{kind}",
        "source_name": "Watch",
        "source_version": "1",
        "unit": "unit",
        "value": None if value is None else str(value),
        "start_date": format_export_timestamp(start),
        "end_date": format_export_timestamp(end or start),
        "received_at": parse_utc("2025-01-05"),
        **overrides,
    }


def sleep_record(stage: str, start: str, end: str, **overrides) -> dict:
    defaults = {"type": "HKCategoryTypeIdentifierSleepAnalysis", "unit": None}
    return record(
        "", f"HKCategoryValueSleepAnalysis{stage}", start, end, **defaults | overrides
    )


def workout(
    activity: str,
    duration,
    start: str,
    end: str,
    distances=(),
    elevation=None,
    **overrides,
) -> dict:
    return {
        "subject_id": "ann",
        "workout_activity_type": f"HKWorkoutActivityType{activity}",
        "duration": None if duration is None else str(duration),
        "duration_unit": "min",
        "start_date": format_export_timestamp(start),
        "end_date": format_export_timestamp(end),
        "statistics": [
            {"type": DISTANCE, "sum": str(miles), "unit": "mi"} for miles in distances
        ],
        "metadata": (
            [] if elevation is None else [{"key": ELEVATION, "value": elevation}]
        ),
        "received_at": parse_utc("2025-01-05"),
        **overrides,
    }


def make_export_xml(records: Iterable[dict] = (), workouts: Iterable[dict] = ()) -> str:
    def render_element(tag: str, attributes: dict, children: Iterable[str] = ()) -> str:
        pairs = [
            f"{k}={quoteattr(text)}"
            for k, text in attributes.items()
            if text is not None
        ]
        return f"<{tag} {' '.join(pairs)}>{''.join(children)}</{tag}>\n"

    def to_attributes(row: dict, column_mapping: dict) -> dict:
        return {attribute: row[column] for column, attribute in column_mapping.items()}

    body = [
        render_element("Record", to_attributes(row, RECORD_ATTRIBUTES))
        for row in records
    ]
    for row in workouts:
        entries_by_tag = {
            "MetadataEntry": row["metadata"],
            "WorkoutStatistics": row["statistics"],
        }
        children = [
            render_element(tag, entry)
            for tag in entries_by_tag
            for entry in entries_by_tag[tag] or ()
            if entry
        ]
        body.append(
            render_element("Workout", to_attributes(row, WORKOUT_ATTRIBUTES), children)
        )
    return render_element("HealthData", {}, body)


def make_zip(xml: str | bytes, member: str = MEMBER) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(member, xml)
    return buffer.getvalue()


def make_archive_row(subject: str, name: str, modified_at: str, content: bytes) -> dict:
    return {
        "path": f"subject_id={subject}/{name}",
        "subject_id": subject,
        "modified_at": parse_utc(modified_at),
        "content": content,
    }


def write_drop_files(folder: Path, *files: dict) -> None:
    """Write `make_archive_row` rows as files in a drop folder and set their modification times."""
    for file in files:
        path = folder / file["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"])
        os.utime(path, (file["modified_at"].timestamp(),) * 2)


def table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[name]))


def make_input_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(table(name, rows), INPUT_TABLES[name])


def write_tables(folder: Path, **rows: Iterable[dict]) -> str:
    """Write all input tables to a data folder. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(table(name, rows.get(name, ())), folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def data_files(folder: Path) -> set[tuple[str, int]]:
    """Return `(path, mtime)` for each data file under a folder, for detecting rewrites."""
    return {(str(file), file.stat().st_mtime_ns) for file in folder.rglob("part-*")}


def count_partition_rows(files: Iterable[tuple[str, int]]) -> int:
    """Count the rows in files from `data_files` that belong to a table partition."""
    return sum(
        pq.read_metadata(path).num_rows
        for path, _ in files
        if "=" in Path(path).parent.name
    )


def list_checkpoint_files(spark: SparkSession) -> set[Path]:
    """List the paths two levels below the session's shared folder."""
    return set(Path(get_shared_folder(spark).removeprefix("file:")).glob("*/*"))
