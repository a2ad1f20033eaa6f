"""End-to-end CLI tests, from argument parsing to output tables."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from pulsefold.cli import main
from pulsefold.schemas import OUTPUT_TABLES
from tests.builders import (
    write_drop_files,
    make_archive_row,
    make_export_xml,
    record,
    table,
    make_zip,
)
from tests.compare import rows

VO2MAX_RECORDS = [
    record("VO2Max", 40, "2023-06-01 08:00"),
    record("VO2Max", 41, "2024-06-01 08:00"),
]


@pytest.fixture
def drop_folder(tmp_path):
    archive_row = make_archive_row(
        "ann", "export.zip", "2025-01-01", make_zip(make_export_xml(VO2MAX_RECORDS))
    )
    write_drop_files(tmp_path / "drop", archive_row)
    return str(tmp_path / "drop")


@pytest.fixture
def json_file(tmp_path):
    def write_json(content):
        (tmp_path / "config.json").write_text(json.dumps(content))
        return str(tmp_path / "config.json")

    return write_json


@pytest.mark.usefixtures("spark")
def test_refresh_prints_report(drop_folder, json_file, tmp_path, capsys):
    targets = {
        key: {"path": str(tmp_path / key), "format": "json"} for key in OUTPUT_TABLES
    }
    main(
        [
            "refresh",
            json_file({"source": {"drop_folder": drop_folder}, "targets": targets}),
        ]
    )
    report = json.loads(capsys.readouterr().out)
    assert (report["records_extracted"], report["rows_loaded"]["health_record"]) == (
        2,
        1,
    )


@pytest.mark.usefixtures("spark")
def test_refresh_rejects_empty_source_unless_allowed(json_file, tmp_path):
    (tmp_path / "drop").mkdir()
    targets = {key: {"path": str(tmp_path / "tables" / key)} for key in OUTPUT_TABLES}
    config_path = json_file(
        {"source": {"drop_folder": str(tmp_path / "drop")}, "targets": targets}
    )
    with pytest.raises(SystemExit, match="no readable export"):
        main(["refresh", config_path])
    assert not (tmp_path / "tables").exists()
    main(["refresh", config_path, "--allow-empty"])
    assert (tmp_path / "tables" / "vo2max").exists()


def test_refresh_reports_invalid_config(json_file, capsys):
    with pytest.raises(SystemExit):
        main(["refresh", json_file({"source": {"table": "archives"}})])
    assert "lacks targets for: health_record" in capsys.readouterr().err


def test_update_applies_settings(spark, drop_folder, json_file, tmp_path):
    settings_path = json_file({"min_date": "2023-01-01"})
    main(
        [
            "update",
            drop_folder,
            str(tmp_path),
            "--run",
            "1",
            "--settings",
            settings_path,
        ]
    )
    daily_df = spark.read.parquet(str(tmp_path / "health_record"))
    assert rows(daily_df, "EndDate") == [(date(2023, 6, 1),), (date(2024, 6, 1),)]


def test_stream_processes_available_files_exactly_once(spark, tmp_path):
    (tmp_path / "raw_records").mkdir()
    pq.write_table(
        table("raw_records", VO2MAX_RECORDS), tmp_path / "raw_records" / "first.parquet"
    )
    for _ in range(2):
        main(["stream", "latest_readings", str(tmp_path), str(tmp_path / "live")])
    latest_df = spark.read.parquet(str(tmp_path / "live" / "latest_readings"))
    assert rows(latest_df, "value", "readings") == [(41, 2)]
