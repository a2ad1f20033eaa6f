"""Sleep analyses: stages, sessions, overlaps, transitions and outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    lead,
    percentile,
    sequence,
    unix_date,
    when,
)

from pulsefold.functions.numbers import round_for_comparison, seconds_to_hours
from pulsefold.functions.sleep import is_sleep, sleep_stage
from pulsefold.functions.times import DAY, MINUTE
from pulsefold.operators.columns import filter_from_date
from pulsefold.operators.quantiles import five_number_summary
from pulsefold.operators.spans import merge_spans
from pulsefold.plans.day_sums import DAY_KEY
from pulsefold.plans.normalize import filter_by_duration, timed
from pulsefold.plans.personal import with_cohort
from pulsefold.settings import DEFAULTS, Settings
from pulsefold.vocabulary import AWAKE, CORE, DEEP, IN_BED, REM, UNSPECIFIED

SESSION_GAP = 30 * MINUTE
SESSION_SUM_COLUMNS = ("segments", "awake_segments", "asleep_seconds")

_STAGE_HOURS = {
    "in_bed_hours": IN_BED,
    "awake_hours": AWAKE,
    "core_hours": CORE,
    "deep_hours": DEEP,
    "rem_hours": REM,
    "unspecified_hours": UNSPECIFIED,
}


def sleep_segments(parsed_records: DataFrame, *stages: str) -> DataFrame:
    """Keep sleep records in `stages` lasting at least a second and under a day, and add `stage`."""
    raw_value = col("raw_value")
    sleep_records = parsed_records.filter(is_sleep(raw_value, stages))
    return filter_by_duration(
        sleep_records.withColumn("stage", sleep_stage(raw_value)), 1, DAY - 1
    )


def daily_sleep_stages(records: DataFrame) -> DataFrame:
    """Compute nightly hours for each of the six sleep stages.

    Also adds the core + deep + REM total for that night and for the next calendar day.
    """
    raw_value = col("raw_value")
    stage_aggs = [
        seconds_to_hours(expr(f"sum(if(stage = '{stage}', value, NULL))")).alias(name)
        for name, stage in _STAGE_HOURS.items()
    ]
    next_day_window = (
        Window.partitionBy("subject_id")
        .orderBy(unix_date("end_date"))
        .rangeBetween(1, 1)
    )
    return (
        timed(records.filter(is_sleep(raw_value)))
        .withColumn("stage", sleep_stage(raw_value))
        .groupBy(*DAY_KEY)
        .agg(*stage_aggs)
        .withColumn("total_hours", expr("core_hours + deep_hours + rem_hours"))
        .withColumn(
            "next_night_total_hours", F.max("total_hours").over(next_day_window)
        )
    )


def sleep_sessions(parsed_records: DataFrame, max_gap: int = SESSION_GAP) -> DataFrame:
    """Sessionize sleep segments into nights and naps, allowing gaps of up to `max_gap` seconds."""
    spans = build_session_spans(parsed_records)
    return format_session_report(
        merge_spans(spans, ["subject_id"], max_gap, SESSION_SUM_COLUMNS)
    )


def build_session_spans(parsed_records: DataFrame) -> DataFrame:
    """Convert each sleep segment to a single-segment session for `merge_spans`."""
    return sleep_segments(
        parsed_records, AWAKE, CORE, DEEP, REM, UNSPECIFIED
    ).selectExpr(
        "subject_id",
        "start_instant",
        "end_instant",
        "1L AS segments",
        f"if(stage = '{AWAKE}', 1L, 0L) AS awake_segments",
        f"if(stage = '{AWAKE}', 0L, elapsed_seconds) AS asleep_seconds",
    )


def format_session_report(sessions: DataFrame) -> DataFrame:
    """Select report columns from merged sessions, converting start and end to timestamps."""
    return sessions.selectExpr(
        "subject_id",
        "timestamp_seconds(start_instant) AS session_start",
        "timestamp_seconds(end_instant) AS session_end",
        *SESSION_SUM_COLUMNS,
    )


def sleep_without_overlap(parsed_records: DataFrame) -> DataFrame:
    """Compute nightly sleep duration both as a plain sum and with overlaps counted only once."""
    segments_by_start = (
        sleep_segments(parsed_records, CORE, DEEP, REM, UNSPECIFIED)
        .groupBy(*DAY_KEY, "source_name", "start_instant")
        .agg(
            expr("max(end_instant) AS end_instant"),
            expr("sum(elapsed_seconds) AS seconds"),
        )
    )
    preceding_window = (
        Window.partitionBy(*DAY_KEY)
        .orderBy("start_instant")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_previous_end = F.max("end_instant").over(preceding_window)
    return (
        segments_by_start.withColumn(
            "new_from", greatest("start_instant", max_previous_end)
        )
        .groupBy(*DAY_KEY)
        .agg(
            expr("sum(seconds) AS summed_seconds"),
            expr("sum(greatest(end_instant - new_from, 0)) AS covered_seconds"),
            expr("count(DISTINCT source_name) AS sources"),
        )
    )


def sleep_stage_transitions(
    parsed_records: DataFrame, max_gap: int = 5 * MINUTE
) -> DataFrame:
    """Count each subject's stage transitions between consecutive segments from the same device.

    Among segments with the same start second, only the first and last can be part of a transition,
    so only those two are kept. Segments are then partitioned into time buckets that are sorted
    independently. Each bucket overlaps the next enough to capture transitions across the boundary.
    """
    device_keys = ["subject_id", "source_name"]
    segments_by_start = (
        sleep_segments(parsed_records, CORE, DEEP, REM, AWAKE)
        .groupBy("start_instant", *device_keys)
        .agg(
            expr("min(struct(end_instant, stage)) AS first"),
            expr("max(struct(end_instant, stage)) AS last"),
        )
    )

    lookahead = DAY + max_gap
    start = col("start_instant")
    bucket_seconds = 14 * lookahead
    start_bucket = floor(start / bucket_seconds)
    bucket_window = Window.partitionBy(*device_keys, "period").orderBy(start)
    gap = lead(start).over(bucket_window) - col("last.end_instant")
    transitions = (
        segments_by_start.withColumn(
            "period",
            explode(
                sequence(floor((start - lookahead) / bucket_seconds), start_bucket)
            ),
        )
        .withColumns(
            {"pause": gap, "to_stage": lead("first.stage").over(bucket_window)}
        )
        .filter((col("period") == start_bucket) & col("pause").between(0, max_gap))
        .groupBy("subject_id", expr("last.stage AS from_stage"), "to_stage")
        .agg(expr("count(*) AS transitions"))
    )
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("subject_id", "from_stage")
    )
    return transitions.withColumn("share", col("transitions") / outgoing_total)


def sleep_regularity(parsed_records: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and weekend delay of each subject's sleep midpoint.

    A night's midpoint is the mean wall-clock time of its sleep, in minutes after midnight.
    """
    segment_midpoint = (
        expr("(start_clock + end_clock) / 2") - unix_date("end_date").cast("long") * DAY
    )
    weighted_midpoint = F.sum(segment_midpoint * col("elapsed_seconds")) / F.sum(
        "elapsed_seconds"
    )
    return (
        sleep_segments(parsed_records, CORE, DEEP, REM, UNSPECIFIED)
        .groupBy(*DAY_KEY)
        .agg((weighted_midpoint / MINUTE).alias("midpoint"))
        .withColumn("weekend", expr("weekday(end_date) >= 5"))
        .groupBy("subject_id")
        .agg(
            expr("count(*) AS nights"),
            expr("avg(midpoint) AS mean_midpoint_minutes"),
            expr("stddev_samp(midpoint) AS stddev_midpoint_minutes"),
            expr(
                "avg(midpoint) FILTER (WHERE weekend) - avg(midpoint) FILTER (WHERE NOT weekend)"
            ).alias("weekend_delay_minutes"),
        )
    )


def sleep_outlier_nights(daily: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Find nights whose sleep total is over `iqr_multiplier` IQRs outside the subject's Q1-Q3."""
    quartiles = percentile("TotalSleepHours", [0.25, 0.75]).over(
        Window.partitionBy("subject_id")
    )
    q1 = expr("quartiles[0]")
    q3 = expr("quartiles[1]")
    margin = (q3 - q1) * iqr_multiplier
    hours = round_for_comparison(col("TotalSleepHours"))
    outlier_type = when(hours < col("lower_fence"), "short").when(
        hours > col("upper_fence"), "long"
    )
    return (
        daily.filter("TotalSleepHours IS NOT NULL")
        .withColumn("quartiles", quartiles)
        .select(
            "subject_id",
            "EndDate",
            "TotalSleepHours",
            round_for_comparison(q1 - margin).alias("lower_fence"),
            round_for_comparison(q3 + margin).alias("upper_fence"),
        )
        .withColumn("side", outlier_type)
        .filter("side IS NOT NULL")
    )


def cohort_sleep_boxplots(
    daily: DataFrame, subjects: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute weekly box plots of nightly sleep by sex and birth decade.

    Totals are rounded to tenths of an hour, so cardinality is low even in the largest cohort.
    """
    reported_days = filter_from_date(
        daily, "WeekEndingDate", settings.weeks_after, inclusive=False
    )
    return five_number_summary(
        with_cohort(reported_days.filter("TotalSleepHours IS NOT NULL"), subjects),
        ["WeekEndingDate", "sex", "birth_decade"],
        "TotalSleepHours",
        expr("count(*) AS nights"),
        expr("count(DISTINCT subject_id) AS subjects"),
    )
