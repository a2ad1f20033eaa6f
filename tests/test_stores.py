"""Tests for jobs that maintain synced tables: late-data merges, backfills, validation, ingest."""

from datetime import date
from itertools import permutations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pulsefold import daily_summary, normalize_records, normalize_workouts
from pulsefold.jobs import validation
from pulsefold.jobs.daily_store import DailyStore
from pulsefold.jobs.record_store import RecordStore
from pulsefold.operators.columns import SchemaMismatch
from pulsefold.queries import refreshes
from pulsefold.queries.catalog import all_queries
from tests.builders import (
    list_checkpoint_files,
    data_files,
    make_input_df,
    read_rows,
    record,
    count_partition_rows,
    sleep_record,
    table,
    parse_utc,
    workout,
    write_tables,
)
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    run_reference_query,
    rows,
)
from tests.task_memory import measure_write_task_memory

VALIDATIONS = [
    ("raw_records", validation.validate_records),
    ("raw_workouts", validation.validate_workouts),
]


def test_merge_matches_full_rebuild_and_reports_change_types(spark, data_dir):
    def round_floats(row):
        return [round(value, 6) if isinstance(value, float) else value for value in row]

    cutoff = parse_utc("2025-01-01")
    initial_tables = {
        name: table(
            name, [r for r in read_rows(data_dir, name) if r["received_at"] < cutoff]
        )
        for name in ("raw_records", "raw_workouts")
    }
    initial_rows = {
        row[:2]: row
        for row in rows(
            run_reference_query("daily_summary", data_dir, **initial_tables)
        )
    }
    expected = []
    for row in rows(run_reference_query("daily_summary", data_dir)):
        if row[:2] not in initial_rows:
            expected.append((*row, "inserted"))
        else:
            is_unchanged = round_floats(row) == round_floats(initial_rows[row[:2]])
            expected.append((*row, "unchanged" if is_unchanged else "updated"))

    assert {row[-1] for row in expected} == {"inserted", "updated", "unchanged"}
    assert_rows_equal(refreshes.merge_late_rows(spark, data_dir), expected)


def test_late_day_updates_preceding_row_without_rewriting_other_months(spark, tmp_path):
    def make_sleep(day, hours):
        return sleep_record("AsleepCore", f"{day} 00:00", f"{day} 0{hours}:00")

    def merge(batch_id, records, workouts=()):
        raw_dfs = make_input_df(spark, "raw_records", records), make_input_df(
            spark, "raw_workouts", workouts
        )
        store.merge(*raw_dfs, batch_id)

    store = DailyStore(spark, str(tmp_path))
    running_workout = workout("Running", 30, "2024-06-10 09:00", "2024-06-10 09:30")
    merge(
        1,
        [
            make_sleep("2024-01-10", 1),
            make_sleep("2024-03-10", 3),
            make_sleep("2024-09-10", 9),
        ],
        [running_workout],
    )
    unaffected_partitions = list(tmp_path.glob("health_record/month_bucket=20240[19]*"))
    assert len(unaffected_partitions) == 2
    files_before = list(map(data_files, unaffected_partitions))

    merge(2, [make_sleep("2024-06-10", 6)])
    merge(2, [make_sleep("2024-06-10", 6)])

    columns = (
        "CoreSleepHours",
        "CoreSleepHoursNextNight",
        "RunningMinutes",
        "change_type",
    )
    assert_rows_equal(
        store.read_with_changes(2).select(*columns),
        [
            (1, 3, 0, "unchanged"),
            (3, 6, 0, "updated"),
            (6, 9, 30, "inserted"),
            (9, None, 0, "unchanged"),
        ],
    )
    assert list(map(data_files, unaffected_partitions)) == files_before


def test_late_record_touches_only_adjacent_partitions(spark, tmp_path):
    history = [
        record("HeartRate", 60, f"2024-0{month}-{day} 08:00", subject_id=str(subject))
        for subject in range(40)
        for month in range(1, 8)
        for day in (10, 20)
    ]
    late_record = record("RestingHeartRate", 55, "2024-04-15 08:00", subject_id="7")
    store = DailyStore(spark, str(tmp_path))
    empty_workouts = make_input_df(spark, "raw_workouts", [])
    store.merge(make_input_df(spark, "raw_records", history), empty_workouts, 1)
    files_before = data_files(tmp_path / "health_record")
    checkpoints = list_checkpoint_files(spark)
    # Corrupt these month partitions so that the merge fails if it reads any of them.
    for file in tmp_path.glob("day_sums/month_bucket=20240[1267]*/*.parquet"):
        file.write_bytes(b"not parquet")

    store.merge(make_input_df(spark, "raw_records", [late_record]), empty_workouts, 2)

    assert (
        count_partition_rows(data_files(tmp_path / "health_record") - files_before)
        < len(history) / 25
    )
    assert store.read().count() == len(history) + 1
    assert list_checkpoint_files(spark) == checkpoints


def test_rounding_tie_beyond_nine_decimals_is_independent_of_order_and_batching(
    spark, tmp_path
):
    values = ["68.1459024978", "93.1802593299", "90.8095541522", "1.3642840201"]
    orderings = [
        [
            record("ActiveEnergyBurned", value, "2024-12-30 08:00", subject_id=str(n))
            for value in ordering
        ]
        for n, ordering in enumerate(permutations(values))
    ]
    store = DailyStore(spark, str(tmp_path))
    empty_workouts = make_input_df(spark, "raw_workouts", [])
    for batch_id, batch_slice in enumerate([slice(0, 3), slice(3, 4)]):
        batch = [row for ordering in orderings for row in ordering[batch_slice]]
        store.merge(
            make_input_df(spark, "raw_records", batch), empty_workouts, batch_id
        )
    single_batch_df = daily_summary(
        normalize_records(make_input_df(spark, "raw_records", sum(orderings, [])))
    )
    for daily_df in (store.read(), single_batch_df):
        assert rows(daily_df, "ActiveCaloriesBurned") == [(254,)] * 24


def test_scan_filter_keeps_sleep_shifted_onto_min_date(spark, tmp_path):
    records = [
        sleep_record("AsleepCore", "2023-12-31 18:00", f"2023-12-31 {end}")
        for end in ("19:59", "20:00")
    ]
    daily_df = all_queries()["daily_summary"](
        spark, write_tables(tmp_path, raw_records=records)
    )
    assert rows(daily_df, "EndDate", "CoreSleepHours") == [(date(2024, 1, 1), 2)]


def test_failed_load_or_backfill_preserves_existing_partitions(spark, tmp_path):
    def make_heart_rate_df(month, values):
        return make_input_df(
            spark,
            "raw_records",
            [record("HeartRate", v, f"{month}-15 08:00") for v in values],
        )

    store = RecordStore(spark, str(tmp_path))
    store.load(make_heart_rate_df("2024-12", [1]))
    failing_df = make_heart_rate_df("2024-12", range(40)).filter(
        "assert_true(value != '39', 'disk lost') IS NULL"
    )
    for write in (
        store.load,
        lambda records: store.backfill(records, date(2024, 12, 1)),
    ):
        with pytest.raises(PySparkException, match="disk lost"):
            write(failing_df)
        assert rows(store.read(), "value") == [(1,)]

    store.load(make_heart_rate_df("2025-01", [2]))
    assert rows(store.read(), "value") == [(2,)]


def test_load_and_backfill_do_not_buffer_rows_for_sorting(spark, tmp_path):
    records = [record("HeartRate", n, f"2024-{10 + n % 3}-15 08:00") for n in range(30)]
    raw_df = make_input_df(spark, "raw_records", records)
    store = RecordStore(spark, str(tmp_path))

    assert measure_write_task_memory(spark, lambda: store.load(raw_df)) == 0
    assert (
        measure_write_task_memory(
            spark, lambda: store.backfill(raw_df, date(2024, 12, 1))
        )
        == 0
    )

    assert_rows_equal(store.read().select("value"), [(n,) for n in range(30)])
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_backfill_overwrites_only_target_month_using_shifted_dates(spark, tmp_path):
    initial_rows = [
        record("HeartRate", 1, f"2024-{month}-15 08:00") for month in (11, 12)
    ]
    late_rows = [
        record("HeartRate", 2, "2024-11-30 23:59"),
        sleep_record("Awake", "2024-11-30 20:00", "2024-11-30 20:01"),
        record("HeartRate", 4, "2024-12-31 23:59"),
        sleep_record("Awake", "2024-12-31 20:00", "2024-12-31 20:02"),
    ]
    store = RecordStore(spark, str(tmp_path))
    store.load(make_input_df(spark, "raw_records", initial_rows))
    november_files = data_files(tmp_path / "records" / "month_start=2024-11-01")

    for _ in range(2):
        store.backfill(
            make_input_df(spark, "raw_records", initial_rows + late_rows),
            date(2024, 12, 24),
        )

    stored_df = store.read().select(F.month("month_start"), "value")
    assert_rows_equal(stored_df, [(11, 1), (12, 1), (12, 60), (12, 4)])
    assert data_files(tmp_path / "records" / "month_start=2024-11-01") == november_files


@pytest.mark.parametrize(("name", "validate"), VALIDATIONS)
def test_accepted_plus_quarantined_rows_equal_input(
    spark, hostile_dir, tmp_path, name, validate
):
    raw_df = make_input_df(spark, name, read_rows(hostile_dir, name))
    result = validate(raw_df, str(tmp_path / "lenient"))
    assert_tables_equal(
        result.accepted.unionByName(result.quarantined.drop("reasons")), raw_df
    )

    assert validate(
        result.accepted, str(tmp_path / "clean"), strict=True
    ).quarantined.isEmpty()
    with pytest.raises(validation.InvalidRowsFound):
        validate(raw_df, str(tmp_path / "strict"), strict=True)
    assert not (tmp_path / "strict").exists()


@pytest.mark.parametrize(("name", "validate"), VALIDATIONS)
def test_validation_checks_columns_and_types(spark, tmp_path, name, validate):
    raw_df = make_input_df(spark, name, [])
    with pytest.raises(SchemaMismatch, match="Missing columns: end_date"):
        validate(raw_df.drop("end_date"), str(tmp_path))
    with pytest.raises(SchemaMismatch, match="end_date is int"):
        validate(raw_df.withColumn("end_date", lit(1)), str(tmp_path))
