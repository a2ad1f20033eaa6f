"""Tests that streaming jobs converge to the batch result despite out-of-order data and crashes."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pulsefold.sources.tables import read_table_stream
from pulsefold.streaming.intervals import SleepSessions, WorkoutHeartRate
from pulsefold.streaming.records import (
    DeduplicatedCalories,
    IngestStatistics,
    LatestReadings,
    NormalizeRecords,
)
from tests.builders import (
    read_rows,
    record,
    sleep_record,
    table,
    parse_utc,
    workout,
)
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    run_reference_query,
    rows,
)


def land_and_process_batch(job, landing, number, **tables):
    """Write one file per input table to the landing directory and run the job to completion."""
    for name, new_rows in tables.items():
        (landing / name).mkdir(parents=True, exist_ok=True)
        pq.write_table(table(name, new_rows), landing / name / f"{number}.parquet")
    streams = [
        read_table_stream(job.spark, str(landing / name), name) for name in job.inputs
    ]
    job.start(*streams).awaitTermination()


def run_shuffled_with_crash(job_type, spark, data_dir, base_dir):
    """Process two random halves, crash between the second write and its commit, then restart."""

    class FailingJob(job_type):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise ConnectionError("killed by the test")

    batches = [{}, {}]
    for name in job_type.inputs:
        shuffled_rows = read_rows(data_dir, name)
        random.Random(1).shuffle(shuffled_rows)
        batches[0][name], batches[1][name] = shuffled_rows[0::2], shuffled_rows[1::2]

    output_dir = str(base_dir / "tables")
    landing = base_dir / "landing"
    land_and_process_batch(job_type(spark, output_dir), landing, 0, **batches[0])
    with pytest.raises(StreamingQueryException, match="killed by the test"):
        land_and_process_batch(FailingJob(spark, output_dir), landing, 1, **batches[1])
    restarted_job = job_type(spark, output_dir)
    land_and_process_batch(
        restarted_job, landing, 2, **dict.fromkeys(job_type.inputs, [])
    )
    return restarted_job


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        (SleepSessions, "sleep_sessions"),
    ],
)
def test_out_of_order_stream_recovers_from_crash(
    spark, hostile_dir, tmp_path, job_type, statement
):
    job = run_shuffled_with_crash(job_type, spark, hostile_dir, tmp_path)
    assert_tables_equal(job.read(), run_reference_query(statement, hostile_dir))


def test_late_segment_merges_sessions_across_month_boundary(spark, tmp_path):
    def make_segment(start, end):
        return sleep_record("AsleepCore", f"{start}:00 +0000", f"{end}:00 +0000")

    job = SleepSessions(spark, str(tmp_path / "tables"))
    initial_segments = [make_segment("2024-12-31 22:00", "2024-12-31 23:50")]
    initial_segments += [make_segment("2025-01-01 01:30", "2025-01-01 02:00")]
    land_and_process_batch(job, tmp_path, 0, raw_records=initial_segments)
    assert job.read().count() == 2

    land_and_process_batch(
        job,
        tmp_path,
        1,
        raw_records=[make_segment("2025-01-01 00:20", "2025-01-01 01:00")],
    )
    expected = (
        "ann",
        parse_utc("2024-12-31 22:00"),
        parse_utc("2025-01-01 02:00"),
        3,
        0,
        10800,
    )
    assert_rows_equal(job.read(), [expected])
