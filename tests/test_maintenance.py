"""Tests for record store compaction and subject erasure from the subject store."""

import json

import pyarrow.parquet as pq
import pytest
from pulsefold.cli import main
from pulsefold.jobs.erasure import expired_subjects
from pulsefold.jobs.record_store import RecordStore, RowCountMismatch
from pulsefold.sinks.journal import Journal
from tests.builders import (
    data_files,
    make_input_df,
    read_rows,
    record,
    parse_utc,
    workout,
)
from tests.compare import assert_tables_equal, run_reference_query, rows
from tests.task_memory import measure_write_task_memory

SQL_NAME_BY_TABLE = {
    "records": "normalize_records",
    "workouts": "normalize_workouts",
    "health_record": "daily_summary",
    "workouts_grouped": "workouts_grouped",
    "vo2max": "vo2max_series",
    "sleep_boxplots": "sleep_boxplots",
    "regimen_boxplots": "regimen_boxplots",
}


@pytest.fixture
def fragmented(spark, hostile_dir, tmp_path):
    store = RecordStore(spark, str(tmp_path))
    store.append(
        spark.read.parquet(f"{hostile_dir}/raw_records.parquet").repartition(4)
    )
    return store


def assert_contains_all_records(store, hostile_dir):
    assert_tables_equal(
        store.read().drop("month_start"),
        run_reference_query("normalize_records", hostile_dir),
    )


def test_compaction_sorts_each_month_and_skips_compacted_partitions(
    fragmented, hostile_dir, tmp_path, capsys
):
    fragmented.compact(file_bytes=40_000)

    assert_contains_all_records(fragmented, hostile_dir)
    inventory = rows(fragmented.file_inventory(), "files", "size_bytes")
    assert max(inventory)[0] > 1 and all(
        count <= 1 + size / 20_000 for count, size in inventory
    )
    file_tables = [pq.ParquetFile(path).read() for path, _ in data_files(tmp_path)]
    assert sum(map(len, file_tables)) == len(read_rows(hostile_dir, "raw_records"))
    for keys in (table.select(["subject_id", "end_datetime"]) for table in file_tables):
        sort_order = [(name, "ascending") for name in keys.column_names]
        assert keys == keys.sort_by(sort_order, null_placement="at_start")

    compacted_files = data_files(tmp_path)
    assert (
        fragmented.compact(file_bytes=40_000) == []
        and data_files(tmp_path) == compacted_files
    )
    fragmented.append(
        make_input_df(
            fragmented.spark, "raw_records", [record("", 1, "2020-02-02 08:00")]
        )
    )
    assert fragmented.compact(file_bytes=40_000) == ["2020-02-01"]
    main(["compact", str(tmp_path)])
    assert "2024-12-01" in json.loads(capsys.readouterr().out)["months_rewritten"]


def test_append_does_not_buffer_rows_for_sorting(spark, tmp_path):
    records = [record("HeartRate", n, f"2024-{10 + n % 3}-15 08:00") for n in range(30)]
    store = RecordStore(spark, str(tmp_path))
    assert (
        measure_write_task_memory(
            spark, lambda: store.append(make_input_df(spark, "raw_records", records))
        )
        == 0
    )
    assert store.read().count() == 30


def test_compaction_write_memory_stays_below_uncompressed_size(spark, tmp_path):
    record_df = make_input_df(
        spark, "raw_records", [record("x" * 1000, 1, "2024-12-15 08:00")]
    )
    subjects_df = spark.range(200_000).selectExpr("string(id % 97) AS subject_id")
    store = RecordStore(spark, str(tmp_path))
    store.append(subjects_df.crossJoin(record_df.drop("subject_id").hint("broadcast")))
    store.sort_rows = 30_000
    assert measure_write_task_memory(spark, store.compact) < 200_000 * 1000 / 2
    assert rows(store.file_inventory(), "record_count", "files") == [(200_000, 1)]


@pytest.mark.parametrize("file_bytes", [40_000, 128 << 20])
def test_multi_task_sort_writes_all_rows_in_order(
    fragmented, hostile_dir, tmp_path, file_bytes
):
    fragmented.sort_rows = 200
    fragmented.compact(file_bytes)

    assert_contains_all_records(fragmented, hostile_dir)
    file_tables = [pq.ParquetFile(path).read() for path, _ in data_files(tmp_path)]
    assert max(map(len, file_tables)) > 2 * fragmented.sort_rows
    for keys in (table.select(["subject_id", "end_datetime"]) for table in file_tables):
        sort_order = [(name, "ascending") for name in keys.column_names]
        assert keys == keys.sort_by(sort_order, null_placement="at_start")
    assert fragmented.compact(file_bytes) == []


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    fragmented, hostile_dir, monkeypatch
):
    def fail_during_rewrite(*_):
        empty_df = fragmented.read().drop("month_start").limit(0)
        empty_df.write.parquet(
            f"{fragmented.path}/month_start=2024-12-01", mode="overwrite"
        )
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Journal, "finish", fail_during_rewrite)
        fragmented.compact()
    assert_contains_all_records(fragmented, hostile_dir)
    fragmented.compact()
    assert_contains_all_records(fragmented, hostile_dir)


def test_staged_row_count_mismatch_preserves_existing_files(
    fragmented, tmp_path, monkeypatch
):
    real_stage = Journal.stage
    files_before = data_files(tmp_path)
    monkeypatch.setattr(
        Journal, "stage", lambda journal, df: real_stage(journal, df.limit(100))
    )
    with pytest.raises(RowCountMismatch):
        fragmented.compact()
    assert files_before <= data_files(tmp_path)


def test_subjects_expire_only_after_full_retention_period(spark):
    def make_record(subject_id, received_at):
        return record(
            "", None, "", subject_id=subject_id, received_at=parse_utc(received_at)
        )

    records = [
        make_record("on time", "2025-01-01"),
        make_record("late", "2024-12-31 23:59:59.999999"),
    ]
    workouts = [workout("", None, "", "", received_at=parse_utc("2025-01-11"))]
    raw_dfs = make_input_df(spark, "raw_records", records), make_input_df(
        spark, "raw_workouts", workouts
    )
    assert rows(expired_subjects(*raw_dfs, days=10)) == [("late",)]
