"""Data quality checks on incoming data, and reconciliation with the daily table."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lag,
    lead,
    lit,
    nullif,
    unix_seconds,
    when,
    xxhash64,
)

from pulsefold.functions.numbers import is_unreadable_value, parse_number
from pulsefold.functions.sleep import is_sleep
from pulsefold.functions.sums import narrow_to_bigint, wide_sum
from pulsefold.functions.text import split_quantity
from pulsefold.functions.times import DAY, MINUTE, local_date
from pulsefold.operators.bloom import cannot_match, might_match
from pulsefold.operators.columns import filter_from_date
from pulsefold.plans.daily import date_spine
from pulsefold.plans.day_sums import DAY_KEY
from pulsefold.plans.normalize import (
    HAS_VALID_DATES,
    select_raw_columns,
    parse_records,
    parse_workouts,
    timed,
)
from pulsefold.settings import DEFAULTS, Settings
from pulsefold.sources.exports import is_export
from pulsefold.vocabulary import OTHER_TOKENS

# Raw records that match on these columns are duplicates.
RECORD_DEDUP_KEY = ("subject_id", "type", "unit", "value", "start_date", "end_date")


def flag_invalid_records(
    raw_records: DataFrame, other_tokens: Sequence[str] = OTHER_TOKENS
) -> DataFrame:
    """Add `reasons`, a comma-separated list of each record's failed checks, or null if valid."""
    raw_value = col("raw_value")
    error_conditions = {
        "missing_type": expr("raw_type IS NULL"),
        "bad_time": ~expr(HAS_VALID_DATES),
        "ends_before_start": expr("elapsed_seconds < 0"),
        "sleep_too_long": is_sleep(raw_value) & (col("elapsed_seconds") >= DAY),
        "bad_value": is_unreadable_value(raw_value, other_tokens),
    }
    return _flag_invalid_rows(
        parse_records(raw_records), raw_records.columns, error_conditions
    )


def flag_invalid_workouts(raw_workouts: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of each workout's failed checks, or null if valid."""
    ascent, _ = split_quantity(col("raw_elevation.value"))
    error_conditions = {
        "missing_activity": expr("raw_activity IS NULL"),
        "bad_time": ~expr(HAS_VALID_DATES),
        "ends_before_start": expr("end_instant < start_instant"),
        "bad_duration": parse_number(col("raw_duration")).isNull(),
        "bad_distance": expr(
            "raw_distance.sum IS NOT NULL AND distance_walking_running IS NULL"
        ),
        "bad_elevation": expr("raw_elevation IS NOT NULL")
        & parse_number(ascent).isNull(),
    }
    return _flag_invalid_rows(
        parse_workouts(raw_workouts), raw_workouts.columns, error_conditions
    )


def _flag_invalid_rows(
    parsed: DataFrame, columns: list[str], error_conditions: Mapping[str, Column]
) -> DataFrame:
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in error_conditions.items())
    )
    flagged = parsed.withColumn("reasons", nullif(reasons, lit("")))
    return select_raw_columns(flagged, [*columns, "reasons"])


def deduplicate_records(raw_records: DataFrame) -> DataFrame:
    """Deduplicate records, keeping the earliest received row per key and the count of `copies`.

    Ties are broken by source name, then version, nulls last. Row hashes are counted first, and a
    Bloom filter limits the full-row sort and shuffle to possible duplicates. That step uses an
    aggregation rather than a window, so heavily duplicated keys are reduced before the shuffle.
    """
    hashed = raw_records.withColumn("row_hash", xxhash64(*RECORD_DEDUP_KEY))
    duplicate_hashes = hashed.groupBy("row_hash").count().filter("count > 1")
    first_received_expr = """
        min(struct(
            received_at,
            source_name IS NULL AS unnamed, source_name,
            source_version IS NULL AS unversioned, source_version
        )) AS first
    """
    deduplicated = (
        might_match(hashed, duplicate_hashes, ["row_hash"])
        # Group by the hash first so the sort rarely has to compare strings.
        .groupBy("row_hash", *RECORD_DEDUP_KEY)
        .agg(expr(first_received_expr), expr("count(*) AS copies"))
        .selectExpr(
            "subject_id",
            "type",
            "first.source_name",
            "first.source_version",
            "unit",
            "value",
            "start_date",
            "end_date",
            "first.received_at",
            "copies",
        )
    )
    unique_records = cannot_match(hashed, duplicate_hashes, ["row_hash"]).withColumn(
        "copies", lit(1)
    )
    return deduplicated.unionByName(unique_records.select(deduplicated.columns))


def record_type_catalog(parsed_records: DataFrame) -> DataFrame:
    """Profile each raw type and unit with row, subject and device counts and quality metrics."""
    # Pre-aggregate by subject and device to reduce the input to the two distinct counts.
    device_stats = parsed_records.groupBy(
        "raw_type", "raw_unit", "subject_id", "source_name"
    ).agg(
        expr("count(*) AS rows"),
        expr("count(raw_value) AS present"),
        count(parse_number(col("raw_value"))).alias("numeric"),
        expr(f"count_if({HAS_VALID_DATES}) AS timed"),
        expr(f"min(end_date) FILTER (WHERE {HAS_VALID_DATES}) AS first_date"),
        expr(f"max(end_date) FILTER (WHERE {HAS_VALID_DATES}) AS last_date"),
    )
    return device_stats.groupBy(expr("raw_type AS type"), expr("raw_unit AS unit")).agg(
        expr("sum(rows) AS record_count"),
        expr("count(DISTINCT subject_id) AS subjects"),
        expr("count(DISTINCT source_name) AS sources"),
        expr("sum(rows - present) AS null_values"),
        expr("sum(numeric) AS numeric_values"),
        expr("sum(present - numeric) AS text_values"),
        expr("sum(rows - timed) AS untimed_rows"),
        expr("min(first_date) AS first_date"),
        expr("max(last_date) AS last_date"),
    )


def ingest_statistics(
    parsed_records: DataFrame, late_threshold: int = 2 * DAY
) -> DataFrame:
    """Count total rows, rows with invalid timestamps and late rows per UTC ingestion date.

    A row is late if it is received more than `late_threshold` seconds after its end time.
    """
    received_seconds = unix_seconds("received_at")
    delay = when(expr(HAS_VALID_DATES), received_seconds - col("end_instant"))
    return (
        parsed_records.select(
            local_date(received_seconds).alias("received_date"), delay.alias("delay")
        )
        .groupBy("received_date")
        .agg(
            expr("count(*) AS record_count"),
            expr("count_if(delay IS NULL) AS untimed_rows"),
            count_if(col("delay") > late_threshold).alias("late_rows"),
            expr("max(delay) AS max_delay_seconds"),
        )
    )


def subject_freshness(
    raw_records: DataFrame,
    raw_workouts: DataFrame,
    files: DataFrame,
    subjects: DataFrame,
) -> DataFrame:
    """Return the latest record, workout and export arrival times for each subject.

    Includes registered subjects with no data and unregistered subjects with data.
    """
    sources = [
        subjects.selectExpr("subject_id", "true AS registered"),
        raw_records.selectExpr("subject_id", "received_at AS record_at"),
        raw_workouts.selectExpr("subject_id", "received_at AS workout_at"),
        files.filter(is_export(col("path"))).selectExpr(
            "subject_id", "modified_at AS export_at"
        ),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
        .groupBy("subject_id")
        .agg(
            expr("count(registered) > 0 AS registered"),
            expr("max(record_at) AS last_record_at"),
            expr("max(workout_at) AS last_workout_at"),
            expr("max(export_at) AS last_export_at"),
            expr(
                "greatest(max(record_at), max(workout_at), max(export_at)) AS last_seen_at"
            ),
        )
    )


def coverage_gaps(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find missing date ranges between consecutive rows of each subject's daily table."""
    date_window = Window.partitionBy("subject_id").orderBy("end_date")
    return (
        filter_from_date(date_spine(records), "end_date", settings.min_date)
        .withColumn("next_date", lead("end_date").over(date_window))
        .selectExpr(
            "subject_id",
            "date_add(end_date, 1) AS gap_start",
            "date_sub(next_date, 1) AS gap_end",
            "datediff(next_date, end_date) - 1L AS missing_days",
        )
        .filter("missing_days > 0")
    )


def utc_offset_periods(parsed_records: DataFrame) -> DataFrame:
    """Find each subject's periods of constant UTC offset and the shift from the previous period.

    A day's offset is the most frequent one among its records' end times, the smallest on a tie.
    """
    offset = (expr("end_clock - end_instant") / MINUTE).cast("int")
    daily_offsets = (
        timed(parsed_records)
        .groupBy(
            "subject_id",
            local_date(col("end_clock")).alias("day"),
            offset.alias("offset"),
        )
        .count()
        .repartition("subject_id")
        .groupBy("subject_id", "day")
        .agg(expr("min(struct(-count AS rarity, offset)).offset AS offset"))
    )
    date_window = Window.partitionBy("subject_id").orderBy("day")
    return (
        daily_offsets.withColumn(
            "shift", col("offset") - lag("offset").over(date_window)
        )
        .withColumn("period", expr("count_if(shift != 0)").over(date_window))
        .groupBy("subject_id", "period")
        .agg(
            expr("min(day) AS first_date"),
            expr("max(day) AS last_date"),
            expr("count(*) AS observed_days"),
            expr("min(offset) AS offset_minutes"),
            expr("min_by(shift, day) AS shift_minutes"),
        )
        .drop("period")
    )


def reconcile_workout_minutes(
    records: DataFrame, workouts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each subject's logged workout minutes with the daily table. Excluded minutes are
    split by the first matching exclusion reason; included minutes are `summary_minutes`.
    """
    exclusion_reason = (
        when(~expr(HAS_VALID_DATES), "untimed")
        .when(col("end_date") < settings.min_date, "early")
        .when(
            col("workout_activity_type").isin(
                [activity.type for activity in settings.activities]
            ),
            None,
        )
        .otherwise("untracked")
    )
    daily_minutes = workouts.groupBy(*DAY_KEY, exclusion_reason.alias("exclusion")).agg(
        wide_sum(col("duration")).alias("minutes")
    )
    categories = ("untimed", "early", "untracked", "no_record", "summary")
    return (
        daily_minutes.join(
            date_spine(records).withColumn("observed", lit(True)), list(DAY_KEY), "left"
        )
        .withColumn(
            "fate", expr("coalesce(exclusion, if(observed, 'summary', 'no_record'))")
        )
        .groupBy("subject_id")
        .agg(
            narrow_to_bigint(F.sum("minutes")).alias("logged_minutes"),
            *(
                narrow_to_bigint(
                    expr(f"sum(if(fate = '{category}', minutes, 0))")
                ).alias(f"{category}_minutes")
                for category in categories
            ),
        )
    )
