"""Tests for full and incremental refreshes of the five output tables.

The archives built here are synthetic, and some are intentionally corrupt.
"""

from dataclasses import replace
from datetime import date

import pytest

from pulsefold import Settings
from pulsefold.jobs.config import InvalidConfig, RefreshConfig
from pulsefold.jobs.subject_refresh import SubjectTables
from pulsefold.queries import refreshes, sql
from pulsefold.schemas import OUTPUT_TABLES
from tests import plain_exports
from tests.builders import (
    list_checkpoint_files,
    data_files,
    make_archive_row,
    make_export_xml,
    make_input_df,
    record,
    count_partition_rows,
    make_zip,
)
from tests.compare import assert_tables_equal, rows, run_sql


def get_loadable_files(data_dir):
    return plain_exports.readable(
        plain_exports.newest(plain_exports.read_export_files(data_dir))
    )


def make_vo2max_export(subject_id, name, modified_at, *values):
    xml = make_export_xml(
        record("VO2Max", value, "2024-12-30 08:00") for value in values
    )
    return make_archive_row(subject_id, name, modified_at, make_zip(xml))


def test_refresh_does_not_reread_or_rewrite_unchanged_subjects(spark, tmp_path):
    ann_export = make_vo2max_export("ann", "export.zip", "2025-01-03", 40)
    bob_export = make_vo2max_export("bob", "export.zip", "2025-01-01", 40)
    store = SubjectTables(spark, str(tmp_path))
    store.refresh(
        make_input_df(spark, "export_archives", [ann_export, bob_export]), run=1
    )
    initial_files = data_files(tmp_path / "vo2max")

    # This archive would be quarantined if the refresh read it again.
    corrupt_export = ann_export | {"content": b"not a zip"}
    empty_export = make_vo2max_export("bob", "export 2.zip", "2025-01-02")
    archives = make_input_df(
        spark, "export_archives", [corrupt_export, bob_export, empty_export]
    )
    store.refresh(archives, run=2)

    assert rows(store.read("vo2max"), "subject_id", "value") == [("ann", 40)]
    assert rows(store.sources.read(), "subject_id", "loaded_in_run") == [
        ("ann", 1),
        ("bob", 2),
    ]
    assert store.quarantine.read().isEmpty()
    assert len(initial_files & data_files(tmp_path / "vo2max")) == 1

    files_before_rerun = data_files(tmp_path)
    store.refresh(archives, run=2)
    assert data_files(tmp_path) == files_before_rerun


def test_incremental_refresh_rewrites_few_rows_and_leaves_no_checkpoints(
    spark, tmp_path
):
    def make_exports_df(name, day, subjects):
        return make_input_df(
            spark,
            "export_archives",
            [make_vo2max_export(str(n), name, day, 40) for n in subjects],
        )

    store = SubjectTables(spark, str(tmp_path), Settings(subject_buckets=100))
    store.receive(make_exports_df("export.zip", "2025-01-01", range(140)), run=1)
    files_before = data_files(tmp_path / "health_record")
    checkpoints = list_checkpoint_files(spark)

    store.receive(make_exports_df("export 2.zip", "2025-01-02", range(10)), run=2)

    assert (
        10
        <= count_partition_rows(data_files(tmp_path / "health_record") - files_before)
        <= 35
    )
    assert list_checkpoint_files(spark) == checkpoints


def test_config_selects_metrics_activities_and_series(spark, data_dir):
    reference_sql = """
        SELECT subject_id, EndDate, Weekday, COLUMNS('SleepHours'), COLUMNS('CaloriesBurned'),
            Steps, StrengthTrainingMinutes, COLUMNS('^Running'), HIITMinutes,
            coalesce(walking, 0)::BIGINT AS WalkingMinutes,
            coalesce(cycling, 0)::BIGINT AS CyclingMinutes,
            TotalWorkoutMinutes - CoreTrainingMinutes + WalkingMinutes + CyclingMinutes AS total,
            WeekEndingDate, StrengthTrained, Ran, HIITTrained,
            (WalkingMinutes > 0)::BIGINT AS Walked, (CyclingMinutes > 0)::BIGINT AS Cycled,
            (total > 0)::BIGINT AS Exercised, series_readings
        FROM daily_summary d
        JOIN (
            SELECT subject_id, end_date AS EndDate,
                sum(coalesce(value, 0)) FILTER (type = 'StepCount') AS Steps,
                count(*) FILTER (type = 'BodyMass') AS series_readings
            FROM parsed_records WHERE timed GROUP BY ALL
        ) USING (subject_id, EndDate)
        LEFT JOIN (
            SELECT subject_id, end_date AS EndDate,
                sum(duration) FILTER (workout_activity_type = 'Walking') AS walking,
                sum(duration) FILTER (workout_activity_type = 'Cycling') AS cycling
            FROM parsed_workouts WHERE timed GROUP BY ALL
        ) USING (subject_id, EndDate)
    """
    expected = run_sql(
        sql.prepend_dependencies(reference_sql),
        data_dir,
        **plain_exports.build_raw_tables(get_loadable_files(data_dir)),
    )
    expected = expected.rename_columns({"total": "TotalWorkoutMinutes"})
    assert_tables_equal(refreshes.configured_refresh(spark, data_dir), expected)


def test_next_run_completes_partially_written_refresh(spark, tmp_path, monkeypatch):
    def fail(*_):
        raise ConnectionError

    archives = [make_vo2max_export("ann", "export.zip", "2025-01-01", 40)]
    failing_store = SubjectTables(spark, str(tmp_path))
    monkeypatch.setattr(failing_store.tables["vo2max"], "rewrite", fail)
    with pytest.raises(ConnectionError):
        failing_store.refresh(make_input_df(spark, "export_archives", archives), run=1)

    archives.append(make_archive_row("ann", "export 2.zip", "2025-01-02", b""))
    store = SubjectTables(spark, str(tmp_path))
    store.refresh(make_input_df(spark, "export_archives", archives), run=2)

    assert rows(store.read_with_source("vo2max"), "value", "loaded_in_run") == [(40, 1)]
    assert rows(store.quarantine.read(), "status") == [("bad_zip",)]


def make_valid_config():
    return {
        "source": {"drop_folder": "/drop"},
        "targets": {key: {"path": f"/tables/{key}"} for key in OUTPUT_TABLES},
    }


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"source": {}}, "drop_folder or a table"),
        ({"source": {"drop_folder": "/a", "table": "/b"}}, "drop_folder or a table"),
        ({"targets": {"vo2max": {"path": "/a"}}}, "lacks targets for: health_record"),
        ({"targets": {"vo2max": {}}}, "A target needs"),
        (
            {"targets": make_valid_config()["targets"] | {"steps": {"path": "/a"}}},
            "unknown targets",
        ),
        ({"settings": {"min_date": "soon"}}, "soon"),
        ({"settings": {"resting_heart_rate": "median"}}, "median"),
        ({"settings": {"colour": "red"}}, "colour"),
        ({"setings": {}}, "unknown sections"),
        ({"settings": {"strict": "false"}}, "strict must be a bool"),
        ({"settings": {"sleep_shift_hours": True}}, "sleep_shift_hours"),
        ({"settings": {"other_tokens": "Mild"}}, "other_tokens must be a list"),
        ({"settings": {"min_date": 20240101}}, "min_date must be a date"),
        ({"settings": {"buckets_per_month": 1001}}, "1 to 1000"),
        ({"settings": {"metrics": ["StepCount"]}}, "a list of Metric"),
        ({"settings": {"metrics": [{"type": "StepCount"}]}}, "column"),
        (
            {"settings": {"metrics": [{"type": "StepCount", "column": "ran"}]}},
            "clash: ran",
        ),
        (
            {"settings": {"metrics": [{"type": "StepCount", "column": "a.b"}]}},
            "letters or digits",
        ),
    ],
)
def test_invalid_config_is_rejected(change, complaint):
    with pytest.raises(InvalidConfig, match=complaint):
        RefreshConfig.from_mapping(make_valid_config() | change)
