"""Declared schemas of the input, normalized and output tables. Nothing is ever inferred."""

from datetime import date

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from pulsefold.settings import DEFAULTS, Settings

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct_of(*bases: StructType, **columns: DataType) -> StructType:
    """A schema with the fields of `bases`, followed by the nullable `columns`."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, kind) for name, kind in columns.items()]
    )


SUBJECT = struct_of(subject_id=STRING)

RECORD_TEXT = struct_of(
    type=STRING,
    source_name=STRING,
    source_version=STRING,
    unit=STRING,
    value=STRING,
    start_date=STRING,
    end_date=STRING,
)
WORKOUT_TEXT = struct_of(
    workout_activity_type=STRING,
    duration=STRING,
    duration_unit=STRING,
    start_date=STRING,
    end_date=STRING,
    statistics=ArrayType(struct_of(type=STRING, sum=STRING, unit=STRING)),
    metadata=ArrayType(struct_of(key=STRING, value=STRING)),
)

RAW_RECORDS = struct_of(SUBJECT, RECORD_TEXT, received_at=TIMESTAMP)
RAW_WORKOUTS = struct_of(SUBJECT, WORKOUT_TEXT, received_at=TIMESTAMP)
EXPORT_ARCHIVES = struct_of(
    path=STRING, subject_id=STRING, modified_at=TIMESTAMP, content=BinaryType()
)
SUBJECTS = struct_of(
    SUBJECT,
    birth_date=DATE,
    sex=STRING,
    sleep_shift_hours=INT,
    min_date=DATE,
    weeks_after=DATE,
    regimen_cutoff=DATE,
)
UNIT_FACTORS = struct_of(unit=STRING, base_unit=STRING, factor=DOUBLE)

INPUT_TABLES = {
    "raw_records": RAW_RECORDS,
    "raw_workouts": RAW_WORKOUTS,
    "export_archives": EXPORT_ARCHIVES,
    "subjects": SUBJECTS,
    "unit_factors": UNIT_FACTORS,
}

RECORDS = struct_of(
    SUBJECT,
    type=STRING,
    unit=STRING,
    value=DOUBLE,
    raw_value=STRING,
    start_datetime=TIMESTAMP_NTZ,
    end_datetime=TIMESTAMP_NTZ,
    elapsed_seconds=LONG,
    start_date=DATE,
    end_date=DATE,
)
WORKOUTS = struct_of(
    SUBJECT,
    workout_activity_type=STRING,
    duration=LONG,
    duration_unit=STRING,
    distance_walking_running=DOUBLE,
    distance_walking_running_unit=STRING,
    elevation_ascended=DOUBLE,
    elevation_ascended_unit=STRING,
    start_datetime=TIMESTAMP_NTZ,
    end_datetime=TIMESTAMP_NTZ,
    start_date=DATE,
    end_date=DATE,
)
# The workout columns that the daily table cannot do without.
WORKOUT_ESSENTIALS = struct_of(
    SUBJECT,
    workout_activity_type=STRING,
    duration=LONG,
    distance_walking_running=DOUBLE,
    elevation_ascended=DOUBLE,
    start_date=DATE,
    end_date=DATE,
)

BOXPLOT = struct_of(Min=DOUBLE, Q1=DOUBLE, Median=DOUBLE, Q3=DOUBLE, Max=DOUBLE)
WORKOUTS_GROUPED = struct_of(
    SUBJECT, end_date=DATE, workout_activity_type=STRING, duration=LONG
)
VO2MAX_SERIES = struct_of(SUBJECT, end_date=DATE, value=DOUBLE)
SLEEP_BOXPLOTS = struct_of(SUBJECT, struct_of(WeekEndingDate=DATE), BOXPLOT)
REGIMEN_BOXPLOTS = struct_of(SUBJECT, BOXPLOT, Regimen=STRING)


def health_record_schema(settings: Settings) -> StructType:
    """The daily table's columns for the configured metrics and activities."""
    kinds = {str: STRING, int: LONG, float: DOUBLE, date: DATE}
    return struct_of(
        SUBJECT, **{name: kinds[kind] for name, kind in settings.daily_columns}
    )


def output_schemas(settings: Settings) -> dict[str, StructType]:
    """The five output tables, in the order in which a refresh loads them."""
    return {
        "health_record": health_record_schema(settings),
        "workouts_grouped": WORKOUTS_GROUPED,
        "vo2max": VO2MAX_SERIES,
        "sleep_boxplots": SLEEP_BOXPLOTS,
        "regimen_boxplots": REGIMEN_BOXPLOTS,
    }


HEALTH_RECORD = health_record_schema(DEFAULTS)
OUTPUT_TABLES = output_schemas(DEFAULTS)
NORMALIZED_TABLES = {
    "records": RECORDS,
    "workouts": WORKOUTS,
    "workout_essentials": WORKOUT_ESSENTIALS,
}
