"""Check one subject's five tables, from synced rows and an export, against hand-computed values."""

from datetime import date

import pytest

from pulsefold import (
    Settings,
    daily_summary,
    normalize_records,
    normalize_workouts,
    regimen_boxplots,
    workouts_grouped,
)
from pulsefold.queries import refreshes, tables
from pulsefold.schemas import OUTPUT_TABLES
from tests.builders import (
    make_archive_row,
    make_export_xml,
    make_input_df,
    record,
    sleep_record,
    workout,
    write_tables,
    make_zip,
)
from tests.compare import assert_rows_equal, rows

RECORDS = [
    record("VO2Max", 41.5, "2023-12-31 10:00"),
    sleep_record("AsleepCore", "2024-11-16 23:00", "2024-11-17 03:00"),
    sleep_record("AsleepDeep", "2024-11-17 03:00", "2024-11-17 04:00"),
    sleep_record("AsleepREM", "2024-11-17 04:00", "2024-11-17 05:30"),
    sleep_record("AsleepCore", "2024-12-29 19:00", "2024-12-29 19:59:59"),
    sleep_record("AsleepCore", "2024-12-29 19:45", "2024-12-29 20:00"),
    sleep_record("AsleepCore", "2024-12-29 23:00", "2024-12-30 03:00"),
    sleep_record("AsleepDeep", "2024-12-30 03:00", "2024-12-30 04:00"),
    sleep_record("AsleepREM", "2024-12-30 04:00", "2024-12-30 05:30"),
    sleep_record("Awake", "2024-12-30 05:30", "2024-12-30 05:40"),
    record("RestingHeartRate", 60, "2024-12-30 08:00"),
    record("RestingHeartRate", 62, "2024-12-30 23:30"),
    record("ActiveEnergyBurned", 200.25, "2024-12-30 09:00", "2024-12-30 10:00"),
    record("ActiveEnergyBurned", 300.25, "2024-12-30 15:00", "2024-12-30 16:00"),
    record("BasalEnergyBurned", 1601.5, "2024-12-30 00:00", "2024-12-30 23:00"),
    record("AppleStandHour", "HKCategoryValueAppleStandHourStood", "2024-12-31 09:00"),
    record("ActiveEnergyBurned", None, "2024-12-31 09:00", "2024-12-31 10:00"),
    sleep_record("AsleepCore", "2025-01-02 00:00", "2025-01-02 05:00"),
    sleep_record("AsleepDeep", "2025-01-02 05:00", "2025-01-02 06:00"),
    sleep_record("AsleepREM", "2025-01-02 06:00", "2025-01-02 08:00"),
    record("VO2Max", 42, "2025-01-02 10:00"),
    record("VO2Max", 42, "2025-01-02 10:00"),
]
WORKOUTS = [
    workout(activity, minutes, f"{day} 22:00", f"{day} 23:00", *measurements)
    for activity, minutes, day, *measurements in [
        ("TraditionalStrengthTraining", 30.5, "2024-11-17"),
        ("TraditionalStrengthTraining", 45.5, "2024-12-30"),
        ("Running", 20.4, "2024-12-30", [1.0, 3.25], "1225 cm"),
        ("Running", 10.4, "2024-12-30", [1.04], "300"),
        ("TraditionalStrengthTraining", 50, "2024-12-31"),
        ("HighIntensityIntervalTraining", 0.4, "2024-12-31"),
        ("CoreTraining", 15, "2024-12-31"),
        ("TraditionalStrengthTraining", 60, "2025-01-01"),
        ("Walking", 40, "2025-01-02", [2.0]),
    ]
]

NOV_17 = date(2024, 11, 17)
DEC_29 = date(2024, 12, 29)
DEC_30 = date(2024, 12, 30)
DEC_31, JAN_1, JAN_2, JAN_5 = date(2024, 12, 31), *(
    date(2025, 1, day) for day in (1, 2, 5)
)

EXPECTED_DAILY = {
    "EndDate": [NOV_17, DEC_29, DEC_30, DEC_31, JAN_2],
    "Weekday": ["Sunday", "Sunday", "Monday", "Tuesday", "Thursday"],
    "CoreSleepHours": [4.0, 1.0, 4.2, None, 5.0],
    "DeepSleepHours": [1.0, None, 1.0, None, 1.0],
    "REMSleepHours": [1.5, None, 1.5, None, 2.0],
    "TotalSleepHours": [6.5, None, 6.7, None, 8.0],
    "CoreSleepHoursNextNight": [1.0, 4.2, None, 5.0, None],
    "DeepSleepHoursNextNight": [None, 1.0, None, 1.0, None],
    "REMSleepHoursNextNight": [None, 1.5, None, 2.0, None],
    "TotalSleepHoursNextNight": [None, 6.7, None, 8.0, None],
    "AvgRestingHeartRateBPM": [None, None, 122.0, None, None],
    "ActiveCaloriesBurned": [None, None, 500.0, 0.0, None],
    "BasalCaloriesBurned": [None, None, 1602.0, None, None],
    "TotalCaloriesBurned": [None, None, 2102.0, None, None],
    "StrengthTrainingMinutes": [30, 0, 46, 50, 0],
    "RunningMinutes": [0, 0, 30, 0, 0],
    "RunningMiles": [0.0, 0.0, 4.2, 0.0, 0.0],
    "RunningMetersAscended": [0.0, 0.0, 15.2, 0.0, 0.0],
    "HIITMinutes": [0, 0, 0, 0, 0],
    "CoreTrainingMinutes": [0, 0, 0, 15, 0],
    "TotalWorkoutMinutes": [30, 0, 76, 65, 0],
    "WeekEndingDate": [NOV_17, DEC_29, JAN_5, JAN_5, JAN_5],
    "StrengthTrained": [1, 0, 1, 1, 0],
    "Ran": [0, 0, 1, 0, 0],
    "HIITTrained": [0, 0, 0, 0, 0],
    "CoreTrained": [0, 0, 0, 1, 0],
    "Exercised": [1, 0, 1, 1, 0],
}
EXPECTED = {
    "health_record": list(zip(*EXPECTED_DAILY.values())),
    "workouts_grouped": [
        (NOV_17, "StrengthTraining", 30),
        (DEC_30, "Running", 30),
        (DEC_30, "StrengthTraining", 46),
        (DEC_31, "CoreTraining", 15),
        (DEC_31, "HighIntensityIntervalTraining", 0),
        (DEC_31, "StrengthTraining", 50),
        (JAN_1, "StrengthTraining", 60),
        (JAN_2, "Walking", 40),
    ],
    "vo2max": [(date(2023, 12, 31), 41.5), (JAN_2, 42.0), (JAN_2, 42.0)],
    "sleep_boxplots": [(DEC_29, *[None] * 5), (JAN_5, 6.7, 7.025, 7.35, 7.675, 8.0)],
    "regimen_boxplots": [(30.0, 34.0, 38.0, 42.0, 46.0, "A"), (*[50.0] * 5, "B")],
}


def get_expected_rows(key):
    return [("ann", *row) for row in EXPECTED[key]]


def daily(spark, records, workouts=(), settings=Settings()):
    return daily_summary(
        normalize_records(make_input_df(spark, "raw_records", records), settings),
        normalize_workouts(make_input_df(spark, "raw_workouts", workouts)),
        settings,
    )


@pytest.mark.parametrize(
    ("key", "query"),
    [
        ("health_record", tables.daily_summary),
        ("workouts_grouped", tables.workouts_grouped),
        ("vo2max", tables.vo2max_series),
        ("sleep_boxplots", tables.sleep_boxplots),
        ("regimen_boxplots", tables.regimen_boxplots),
    ],
)
def test_builds_table_from_synced_rows(spark, tmp_path, key, query):
    data_dir = write_tables(tmp_path / "in", raw_records=RECORDS, raw_workouts=WORKOUTS)
    spark.range(3).write.parquet(str(tmp_path / key))

    query(spark, data_dir, str(tmp_path))

    stored_df = spark.read.parquet(str(tmp_path / key))
    assert stored_df.schema == OUTPUT_TABLES[key]
    assert_rows_equal(stored_df, get_expected_rows(key))


def test_builds_tables_from_export_archive(spark, tmp_path):
    archive = make_archive_row(
        "ann", "export.zip", "2025-01-03", make_zip(make_export_xml(RECORDS, WORKOUTS))
    )
    data_dir = write_tables(tmp_path / "in", export_archives=[archive])

    refreshes.refresh_tables(spark, data_dir, str(tmp_path))

    for key in OUTPUT_TABLES:
        assert_rows_equal(
            spark.read.parquet(str(tmp_path / key)), get_expected_rows(key)
        )


@pytest.mark.parametrize(
    ("option", "value"),
    [
        ("spark.sql.session.timeZone", "Pacific/Kiritimati"),
        ("spark.sql.ansi.enabled", "false"),
        ("spark.sql.shuffle.partitions", "3"),
    ],
)
def test_result_is_independent_of_spark_config_row_order_and_other_subjects(
    spark, option, value
):
    session = spark.newSession()
    session.conf.set(option, value)
    bob_records = [
        sleep_record(
            "AsleepCore", "2025-01-03 01:00", "2025-01-03 02:00", subject_id="bob"
        )
    ]
    bob_records += [record("VO2Max", "n/a", "never", subject_id="bob")]

    result = daily(session, (RECORDS + bob_records)[::-1], WORKOUTS[::-1])

    assert_rows_equal(
        result.filter("subject_id = 'ann'"), get_expected_rows("health_record")
    )


def test_settings_override_min_date_sleep_shift_and_heart_rate_aggregation(spark):
    settings = Settings(sleep_shift_hours=0, min_date=DEC_30, resting_heart_rate="mean")
    result = daily(spark, RECORDS, settings=settings)
    assert rows(result, "EndDate", "CoreSleepHours", "AvgRestingHeartRateBPM") == [
        (DEC_30, 4.0, 61.0),
        (DEC_31, None, None),
        (JAN_2, 5.0, None),
    ]


@pytest.mark.parametrize(
    "calories", [(0.1, 0.2, 2.2), (2.2, 0.2, 0.1), (1e15, 2.5, -1e15)]
)
def test_rounding_tie_is_independent_of_row_order(spark, calories):
    records = [
        record("ActiveEnergyBurned", value, "2024-12-30 09:00") for value in calories
    ]
    coalesced_df = normalize_records(
        make_input_df(spark, "raw_records", records).coalesce(1)
    )
    assert rows(daily_summary(coalesced_df), "ActiveCaloriesBurned") == [(2.0,)]


def test_subject_without_workouts_has_zero_totals_and_null_regimen_stats(spark):
    daily_df = daily(spark, [record("StepCount", 900, "2024-12-30 09:00")])
    assert rows(daily_df, "TotalSleepHours", "RunningMiles", "Exercised") == [
        (None, 0.0, 0)
    ]
    assert_rows_equal(
        regimen_boxplots(daily_df), [("ann", *[None] * 5, regimen) for regimen in "AB"]
    )


def test_workouts_without_records_produce_no_daily_rows_but_are_still_grouped(spark):
    assert daily(spark, [], WORKOUTS).isEmpty()
    grouped_df = workouts_grouped(
        normalize_workouts(make_input_df(spark, "raw_workouts", WORKOUTS))
    )
    assert_rows_equal(grouped_df, get_expected_rows("workouts_grouped"))
