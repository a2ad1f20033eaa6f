"""Tests for table sinks: full loads, incremental batches and intermediate storage paths."""

from datetime import date
from types import SimpleNamespace

import pytest
from pulsefold.schemas import DATE, LONG, struct_of
from pulsefold.sinks.batch_log import BatchLog
from pulsefold.sinks.journal import Journal
from pulsefold.sinks.ordered_csv import read_ordered_csv, write_ordered_csv
from pulsefold.sinks.partitioned import PartitionedTable, by_month, by_subject
from pulsefold.storage import make_unique_path, get_shared_folder
from tests.builders import data_files
from tests.compare import assert_rows_equal, rows

MAY, JUNE, JULY = (date(2024, month, 1) for month in (5, 6, 7))
COUNTS_SCHEMA = struct_of(day=DATE, n=LONG)


@pytest.fixture
def counts(spark):
    return lambda *data: spark.createDataFrame(data, COUNTS_SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(
        spark, str(tmp_path / "counts"), COUNTS_SCHEMA, by_month("day")
    )


def readings(spark, *values):
    data = [(value, "spare", MAY, "ann") for value in values]
    schema = "value int, note string, end_date date, subject_id string"
    return spark.createDataFrame(data, schema)


def test_accumulate_is_idempotent_and_rewrites_only_affected_partitions(
    table, counts, tmp_path
):
    assert table.read().isEmpty()
    table.accumulate(counts((MAY, 1), (JUNE, 2)), ["day"], batch_id=1)
    may_files = data_files(tmp_path / "counts" / "month=202405")

    table.accumulate(counts((JUNE, 10), (JULY, 20)), ["day"], batch_id=2)
    table.accumulate(counts((JUNE, 10), (JULY, 20)), ["day"], batch_id=2)
    table.accumulate(counts((MAY, 1), (JUNE, 2)), ["day"], batch_id=1)

    assert_rows_equal(table.read(), [(MAY, 1), (JUNE, 12), (JULY, 20)])
    assert_rows_equal(
        table.spark.read.parquet(table.path).drop("month"), rows(table.read())
    )
    assert data_files(tmp_path / "counts" / "month=202405") == may_files


def test_interrupted_partition_swap_is_replayed(table, counts, monkeypatch):
    def fail_during_swap(*_):
        counts().write.parquet(f"{table.path}/month=202406", mode="overwrite")
        raise ConnectionError

    table.accumulate(counts((MAY, 1), (JUNE, 2)), ["day"], batch_id=1)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Journal, "finish", fail_during_swap)
        table.accumulate(counts((JUNE, 10)), ["day"], batch_id=2)

    table.accumulate(counts((JUNE, 100)), ["day"], batch_id=3)
    table.accumulate(counts((JUNE, 10)), ["day"], batch_id=2)
    assert_rows_equal(table.read(), [(MAY, 1), (JUNE, 112)])


def test_rewrite_can_empty_a_partition(table, counts):
    table.upsert(counts((MAY, 1), (JUNE, 2), (JULY, 3)), ["day"])
    table.rewrite([202405, 202406], lambda df: df.filter("n = 2"))
    assert_rows_equal(table.read(), [(JUNE, 2), (JULY, 3)])
    table.rewrite([202406], lambda df: df.filter("false"))
    assert_rows_equal(table.read(), [(JULY, 3)])


def test_rewrite_rejects_rows_outside_target_partitions(table, counts):
    table.upsert(counts((MAY, 1), (JUNE, 2)), ["day"])
    with pytest.raises(ValueError, match="202406"):
        table.rewrite([202405], lambda _: counts((JUNE, 9)))
    assert_rows_equal(table.read(), [(MAY, 1), (JUNE, 2)])


def test_batch_log_overwrites_replayed_batch(spark, counts, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), COUNTS_SCHEMA, by_month("day"))
    assert log.read().isEmpty()
    log.append(counts(), 0)
    assert log.read("batch = 0").isEmpty()
    log.append(counts((MAY, 1)), 1)
    log.append(counts((JUNE, 2), (JULY, 3)), 2)
    log.append(counts((JUNE, 2)), 2)
    assert_rows_equal(log.read(), [(MAY, 1), (JUNE, 2)])
    assert rows(log.read_batch(2)) == [(JUNE, 2)] and log.read_batch(0).isEmpty()


def test_bucket_count_is_fixed_on_first_use(spark, tmp_path):
    assert by_subject(spark, str(tmp_path), 5) == by_subject(spark, str(tmp_path), 9)


def test_ordered_csv_is_globally_sorted_across_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    unsorted_df = session.range(500).selectExpr("id * 7 % 500 AS n")

    write_ordered_csv(unsorted_df, str(tmp_path / "csv"), ["n"])

    file_lines = [
        file.read_text().split() for file in sorted(tmp_path.glob("csv/*.csv"))
    ]
    assert len(file_lines) > 1 and {lines[0] for lines in file_lines} == {"n"}
    assert [int(line) for lines in file_lines for line in lines[1:]] == list(range(500))
    numbered_df = read_ordered_csv(session, str(tmp_path / "csv"), unsorted_df.schema)
    assert_rows_equal(numbered_df, [(n, n + 1) for n in range(500)])


def test_line_numbers_follow_file_order_for_unsorted_csv(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n\n7\n5\n")
    (tmp_path / "b.csv").write_text("n\n9\n1\n3\n")
    numbered_df = read_ordered_csv(spark, str(tmp_path), struct_of(n=LONG))
    assert_rows_equal(numbered_df, [(7, 1), (5, 2), (9, 3), (1, 4), (3, 5)])


def test_intermediate_paths_use_session_checkpoint_dir():
    def make_session(directory):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: directory)
        return SimpleNamespace(
            conf={"spark.checkpoint.dir": directory}, sparkContext=context
        )

    assert make_unique_path(make_session("hdfs:///work/"), "scan").startswith(
        "hdfs:///work/scan-"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session(None))
