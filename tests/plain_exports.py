"""In-memory reference parser for exports, used to verify the Spark jobs."""

import io
import zipfile
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame

from pulsefold.schemas import OUTPUT_TABLES
from tests.builders import (
    MEMBER,
    RECORD_ATTRIBUTES,
    WORKOUT_ATTRIBUTES,
    read_rows,
    table,
)
from tests.compare import assert_tables_equal, run_reference_query

_SQL_NAME_BY_TABLE = {"health_record": "daily_summary", "vo2max": "vo2max_series"}


@dataclass
class ExportFile:
    path: str
    subject_id: str
    modified_at: datetime
    content: bytes

    def __post_init__(self):
        self.status, self.root = self._read()

    def _read(self):
        filename = self.path.split("/")[-1]
        if not (filename.startswith("export") and filename.endswith(".zip")):
            return "ignored", None
        try:
            xml = zipfile.ZipFile(io.BytesIO(self.content)).read(MEMBER)
            return "ok", ElementTree.fromstring(xml)
        except zipfile.BadZipFile:
            return "bad_zip", None
        except KeyError:
            return "missing_member", None
        except ElementTree.ParseError:
            return "bad_xml", None

    def records(self) -> list[dict]:
        return [
            self._row(element, RECORD_ATTRIBUTES)
            for element in self.root.iterfind("Record")
        ]

    def workouts(self) -> list[dict]:
        return [
            {
                **self._row(element, WORKOUT_ATTRIBUTES),
                "statistics": [
                    child.attrib for child in element.iterfind("WorkoutStatistics")
                ],
                "metadata": [
                    child.attrib for child in element.iterfind("MetadataEntry")
                ],
            }
            for element in self.root.iterfind("Workout")
        ]

    def _row(self, element, attribute_by_column: dict) -> dict:
        values = {
            column: element.get(name) for column, name in attribute_by_column.items()
        }
        return {"subject_id": self.subject_id, **values}


def read_export_files(data_dir: str) -> list[ExportFile]:
    """Read the files in `export_archives`, sorted by modification time and then path."""
    files = [ExportFile(**row) for row in read_rows(data_dir, "export_archives")]
    return sorted(files, key=lambda file: (file.modified_at, file.path))


def newest(files: Iterable[ExportFile]) -> list[ExportFile]:
    """Return the latest `export*.zip` file per subject. `files` must be sorted oldest first."""
    return list(
        {file.subject_id: file for file in files if file.status != "ignored"}.values()
    )


def readable(files: Iterable[ExportFile]) -> list[ExportFile]:
    return [file for file in files if file.status == "ok"]


def build_raw_tables(files: list[ExportFile]) -> dict[str, pa.Table]:
    """Build Arrow tables from readable exports to replace the synced tables in reference SQL."""
    return {
        "raw_records": table(
            "raw_records", [row for file in files for row in file.records()]
        ),
        "raw_workouts": table(
            "raw_workouts", [row for file in files for row in file.workouts()]
        ),
    }


def assert_output_tables_match(
    read_table: Callable[[str], DataFrame], files: list[ExportFile], data_dir: str
) -> None:
    """Assert that all five output tables match the reference query results for `files`."""
    raw_tables = build_raw_tables(files)
    for key in OUTPUT_TABLES:
        assert_tables_equal(
            read_table(key),
            run_reference_query(
                _SQL_NAME_BY_TABLE.get(key, key), data_dir, **raw_tables
            ),
        )
