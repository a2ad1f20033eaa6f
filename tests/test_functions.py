"""Edge-case tests for parsing and normalizing individual values."""

import random
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from pulsefold import Settings, normalize_records, normalize_workouts
from pulsefold.functions import numbers, text, times
from pulsefold.functions.sums import exact_sum
from tests.builders import (
    DISTANCE,
    ELEVATION,
    make_input_df,
    record,
    sleep_record,
    workout,
)
from tests.compare import rows


def assert_column_mapping(spark, column_fn, cases, data_type="string"):
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"given {data_type}"
    )
    assert dict(input_df.select("given", column_fn(F.col("given"))).collect()) == cases


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "61": 61,
        " 61 ": 61,
        "6.10e+01": 61,
        "-1": -1,
        "+.5": 0.5,
        "7.": 7,
        "1E308": 1e308,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "e5",
        "1e",
        "1 2",
        "--1",
        "72,5",
        "n/a",
        "NaN",
        "Infinity",
    ]
    invalid += [
        "1e999",
        "-1E999",
        "9" * 400,
        "1d",
        "1f",
        "0x10",
        "1_000",
        "5\n",
        "\t5",
        "٣",
    ]
    assert_column_mapping(spark, numbers.parse_number, valid | dict.fromkeys(invalid))


def test_parse_timestamp_accepts_only_valid_times_in_export_format(spark):
    valid = {
        "2024-12-30 23:30:00 -0500": datetime(2024, 12, 30, 23, 30),
        "2024-02-29 00:00:59 +1400": datetime(2024, 2, 29, 0, 0, 59),
        "2024-02-29 00:00:58 -1800": datetime(2024, 2, 29, 0, 0, 58),
        "2024-02-29 00:00:57 +1759": datetime(2024, 2, 29, 0, 0, 57),
        # This time falls in a DST gap in the session time zone.
        "2024-03-10 02:30:00 +0000": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        None,
        "2024-12-30 23:30:00",
        "2024-12-30T23:30:00 -0500",
        "2024-12-30 23:30:00 -05:00",
        " 2024-12-30 23:30:00 -0500",
        "2024-12-30 23:30:00 -0500\n",
        "2023-02-29 10:00:00 -0500",
        "2024-13-01 10:00:00 -0500",
        "2024-12-30 24:00:00 -0500",
        "2024-12-30 23:59:60 -0500",
        "2024-12-30 23:30:00 -0575",
        "2024-12-30 23:30:00 +1801",
        "2024-12-30 23:30:00 -1900",
        "2024-12-30 23:30:00 +9900",
        "0000-01-01 00:00:00 +0000",
    ]
    assert_column_mapping(spark, times.parse_timestamp, valid | dict.fromkeys(invalid))


def test_utc_offset_sign_applies_to_minutes(spark):
    offsets = {"-0330": -12600, "+0530": 19800, "-0030": -1800, "-0000": 0}
    cases = {
        f"2024-12-30 08:00:00 {offset}": seconds for offset, seconds in offsets.items()
    }
    assert_column_mapping(spark, times.offset_seconds, cases)


def test_local_date_floors_pre_epoch_timestamps(spark):
    cases = {"1969-12-31 23:59:59 +0000": date(1969, 12, 31)}
    assert_column_mapping(
        spark, lambda col: times.local_date(times.parse_local_seconds(col)), cases
    )


def test_week_ends_on_sunday_inclusive(spark):
    cases = {
        date(2024, 12, 29): date(2024, 12, 29),
        date(2024, 12, 30): date(2025, 1, 5),
    }
    assert_column_mapping(spark, times.week_ending, cases, "date")


def test_seconds_to_hours_matches_numpy_rounding(spark):
    hours_df = spark.range(86400).select(
        "id", numbers.seconds_to_hours(F.col("id")).alias("hours")
    )
    actual = hours_df.toArrow().sort_by("id")["hours"].to_numpy()
    assert (actual == np.round(np.arange(86400) / 3600, 1)).all()


def test_type_prefix_is_stripped_by_length(spark):
    cases = {
        "HKDataTypeSleepDurationGoal": "oal",
        "StepCount": "",
        "é" * 25: "é",
        None: None,
    }
    assert_column_mapping(spark, lambda col: text.strip_type_prefix(col, 24), cases)


def test_quantity_splits_on_first_space(spark):
    cases = {
        "1225 cm": ["1225", "cm"],
        "300": ["300", None],
        "3 kcal / hr": ["3", "kcal / hr"],
        " 5": ["", "5"],
        "5 m": ["5 m", None],
        None: [None, None],
    }
    assert_column_mapping(spark, lambda col: array(*text.split_quantity(col)), cases)


@pytest.mark.parametrize("largest", [10**7, 10**15])
def test_exact_sum_matches_decimal_arithmetic(spark, largest):
    rng = random.Random(3)
    groups = {
        scale: [
            Decimal(rng.randint(-largest, largest)).scaleb(-scale) for _ in range(500)
        ]
        for scale in range(19)
    }
    values = [
        (scale, float(value)) for scale, group in groups.items() for value in group
    ]
    grouped = spark.createDataFrame(values, "digits int, x double").groupBy("digits")
    assert dict(grouped.agg(exact_sum(F.col("x"))).collect()) == {
        scale: float(sum(group)) for scale, group in groups.items()
    }


@pytest.mark.parametrize("value", [1e300, 1e-300, 0.123456789012345])
def test_exact_sum_preserves_extreme_values(spark, value):
    total = spark.range(2).select(exact_sum(lit(value))).first()[0]
    assert total == pytest.approx(2 * value, rel=1e-15, abs=0)


@pytest.mark.parametrize(
    ("start", "end", "elapsed", "value"),
    [
        ("2024-03-10 01:30:00 -0500", "2024-03-10 03:30:00 -0400", 3600, 3600),
        ("2024-12-29 01:00", "2024-12-30 02:00", 90000, 3600),
        ("2024-12-30 02:00", "2024-12-30 01:59", -60, 86340),
        ("2024-12-30 02:00", "soon", None, None),
    ],
)
def test_sleep_value_is_elapsed_seconds_modulo_one_day(
    spark, start, end, elapsed, value
):
    records = normalize_records(
        make_input_df(spark, "raw_records", [sleep_record("InBed", start, end)])
    )
    assert rows(records, "elapsed_seconds", "value", "unit") == [(elapsed, value, "s")]


def test_unknown_value_is_null_unless_strict(spark):
    def normalize_value(value, **settings):
        raw_df = make_input_df(
            spark, "raw_records", [record("HeartRate", value, "2024-12-30 08:00")]
        )
        return (
            normalize_records(raw_df, Settings(**settings))
            .select("value", "raw_value")
            .first()
        )

    assert normalize_value("abc", strict=False) == (None, "abc")
    assert normalize_value("HKCategoryValueNotApplicable", strict=True).value is None
    assert normalize_value(None, strict=True).value is None
    assert normalize_value("abc", strict=True, other_tokens=("abc",)).value is None
    with pytest.raises(SparkRuntimeException, match="Unreadable record value: abc"):
        normalize_value("abc", strict=True)


def test_workout_values_do_not_depend_on_declared_units(spark):
    raw_workout = workout(
        "Running", 1.5, "2024-12-30 08:00", "2024-12-30 09:30", [5], "100 ft"
    )
    raw_workout["duration_unit"], raw_workout["statistics"][0]["unit"] = "hr", "km"
    result = normalize_workouts(
        make_input_df(spark, "raw_workouts", [raw_workout])
    ).first()
    assert result[2:8] == (2, "hr", 5.0, "km", 1.0, "ft")


def test_workout_uses_last_statistic_and_metadata_entry_even_if_null(spark):
    raw_workout = workout(
        "Running", 30, "2024-12-30 08:00", "2024-12-30 08:30", [5], "900 cm"
    )
    raw_workout["statistics"].append({"type": DISTANCE, "sum": None, "unit": "km"})
    raw_workout["metadata"].append({"key": ELEVATION, "value": None})
    result = normalize_workouts(
        make_input_df(spark, "raw_workouts", [raw_workout])
    ).first()
    assert result[4:8] == (None, "km", 0.0, None)
