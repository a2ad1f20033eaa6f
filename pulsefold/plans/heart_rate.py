"""Workout heart-rate analyses: summary statistics, time in zones and recovery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    year,
)

from pulsefold.functions.times import DAY, MINUTE, local_date
from pulsefold.operators.bloom import might_match
from pulsefold.operators.range_totals import tile_readings, aggregate_over_spans
from pulsefold.plans.metrics import readings
from pulsefold.plans.normalize import timed
from pulsefold.plans.workouts import ENDED_AT, STARTED_AT, WORKOUT_KEY
from pulsefold.storage import materialize
from pulsefold.vocabulary import HEART_RATE

# Lower bounds of zones 2 to 5, as percentages of the predicted maximum heart rate.
ZONE_LOWER_BOUNDS = (60, 70, 80, 90)
# Maximum time a reading is forward-filled when no newer reading follows.
MAX_FORWARD_FILL_SECONDS = 10 * MINUTE

_WORKOUT_COLUMNS = ("subject_id", "workout_activity_type", STARTED_AT, ENDED_AT)
_ZONE_COLUMNS = [f"zone{zone}_seconds" for zone in range(1, len(ZONE_LOWER_BOUNDS) + 2)]


def workout_heart_rate(
    parsed_records: DataFrame, parsed_workouts: DataFrame
) -> DataFrame:
    """Compute the count, mean, min and max of heart-rate readings starting during each workout."""
    spans = timed(parsed_workouts).select(*WORKOUT_KEY)
    tiles = build_heart_rate_tiles(parsed_records, spans)
    return format_heart_rate_report(aggregate_over_spans(spans, tiles, ["subject_id"]))


def get_workout_spans(parsed_workouts: DataFrame) -> DataFrame:
    """Return timed workout spans, deduplicated by subject, activity, start and end."""
    return timed(parsed_workouts).select(*WORKOUT_KEY).distinct()


def build_heart_rate_tiles(
    parsed_records: DataFrame, spans: DataFrame | None = None
) -> DataFrame:
    """Build per-subject tiles for `aggregate_over_spans`, optionally pruned to `spans`."""
    hr_readings = readings(parsed_records, HEART_RATE)
    return tile_readings(hr_readings, ["subject_id"], "start_instant", "value", spans)


def format_heart_rate_report(totals: DataFrame) -> DataFrame:
    """Convert per-workout heart-rate aggregates to the report columns."""
    return totals.selectExpr(
        *_WORKOUT_COLUMNS,
        "readings",
        "try_divide(total, readings) AS mean_bpm",
        "least AS min_bpm",
        "greatest AS max_bpm",
    )


def heart_rate_recovery(
    parsed_records: DataFrame, parsed_workouts: DataFrame
) -> DataFrame:
    """Compute each workout's one-minute heart-rate recovery.

    Recovery is the drop from the peak in the last five minutes to the reading closest to one minute
    after the workout, within a 30-second tolerance. Ties use the earlier reading. Each workout
    joins at most one value per second from three five-minute blocks.
    """
    block_seconds = 5 * MINUTE
    first_block, last_block = (
        floor((col("end_instant") + offset) / block_seconds)
        for offset in (-block_seconds, 90)
    )
    workout_blocks = _get_positive_duration_spans(parsed_workouts).withColumn(
        "block", explode(sequence(first_block, last_block))
    )
    hr_readings = _get_heart_rate_readings(parsed_records).withColumn(
        "block", floor(col("at") / block_seconds)
    )
    join_keys = ["subject_id", "block"]
    candidate_readings = (
        might_match(hr_readings, workout_blocks, join_keys)
        .groupBy(*join_keys, "at")
        .agg(expr("max(bpm) AS bpm"))
    )
    return (
        workout_blocks.join(candidate_readings, join_keys, "left")
        .withColumn("after", expr("at - end_instant"))
        .groupBy(*WORKOUT_KEY)
        .agg(
            expr(
                f"max(if(at >= start_instant AND after BETWEEN -{block_seconds} AND 0, bpm, NULL)) AS peak"
            ),
            expr(
                "min(if(abs(after - 60) <= 30, (abs(after - 60), after, bpm), NULL)) AS rest"
            ),
        )
        .selectExpr(
            *_WORKOUT_COLUMNS,
            "peak AS peak_bpm",
            "rest.bpm AS recovery_bpm",
            "rest.after AS seconds_after",
            "peak - rest.bpm AS drop_bpm",
        )
    )


def heart_rate_zones(
    parsed_records: DataFrame, parsed_workouts: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Compute each workout's seconds in five zones of predicted maximum heart rate (220 - age).

    Readings are forward-filled for at most `MAX_FORWARD_FILL_SECONDS`. Each day that a workout
    overlaps gets a cumulative sum of seconds per zone, and time in zone is the difference between
    its values at the workout's end and start. This avoids joining readings to individual workouts,
    and limits each window partition to one day of one subject's data.
    """
    age = year(local_date(col("start_instant"))) - year("birth_date")
    workouts = materialize(
        _get_positive_duration_spans(parsed_workouts)
        .join(subjects, "subject_id", "left")
        .select(*WORKOUT_KEY, (220 - age).alias("predicted_max_bpm"))
        .withColumn("workout", struct(*WORKOUT_KEY))
    )
    workout_days = workouts.filter("predicted_max_bpm IS NOT NULL").selectExpr(
        "*",
        f"explode(sequence(floor(start_instant / {DAY}), floor((end_instant - 1) / {DAY}))) AS day",
    )
    signed_bounds = f"-1, greatest(start_instant, day * {DAY}), 1, least(end_instant, (day + 1) * {DAY})"
    partition_keys = ["subject_id", "day", "predicted_max_bpm"]
    boundary_events = workout_days.selectExpr(
        *partition_keys, "workout", f"stack(2, {signed_bounds}) AS (sign, at)"
    )

    days_expr = f"explode(sequence(floor(at / {DAY}), floor((at + {MAX_FORWARD_FILL_SECONDS} - 1) / {DAY}))) AS day"
    hr_readings = might_match(
        _get_heart_rate_readings(parsed_records).selectExpr("*", days_expr),
        workout_days,
        partition_keys[:2],
    )
    hr_readings = hr_readings.groupBy(*partition_keys[:2], "at").agg(
        expr("max(bpm) AS bpm")
    )
    hr_readings = hr_readings.join(
        workout_days.select(*partition_keys).distinct(), partition_keys[:2]
    )

    event_window = Window.partitionBy(*partition_keys).orderBy(
        "at", "bpm", "workout", "sign"
    )
    running_window = event_window.rowsBetween(Window.unboundedPreceding, 0)
    zone_expr = " + ".join(
        f"int(bpm >= predicted_max_bpm * {bound} / 100D)" for bound in ZONE_LOWER_BOUNDS
    )
    reading = expr(
        f"if(bpm IS NULL, NULL, struct({zone_expr} AS zone, at + {MAX_FORWARD_FILL_SECONDS} AS expiry))"
    )
    filled_seconds = greatest(
        least(lead("at").over(event_window), "held.expiry") - col("at"), lit(0)
    )
    events = (
        hr_readings.unionByName(boundary_events, allowMissingColumns=True)
        .withColumn("held", last(reading, ignorenulls=True).over(running_window))
        .withColumn("seconds", filled_seconds)
    )
    zone_seconds = [
        expr(f"if(held.zone = {index}, seconds, 0)")
        for index in range(len(_ZONE_COLUMNS))
    ]
    running_totals = events.withColumns(
        {
            name: F.sum(seconds).over(running_window) - seconds
            for name, seconds in zip(_ZONE_COLUMNS, zone_seconds)
        }
    )
    zone_totals = running_totals.filter("workout IS NOT NULL").groupBy("workout")
    zone_totals = zone_totals.agg(
        *(expr(f"sum(sign * {name}) AS {name}") for name in _ZONE_COLUMNS)
    )
    return (
        workouts.join(zone_totals, "workout", "left")
        .fillna(0, _ZONE_COLUMNS)
        .selectExpr(
            *_WORKOUT_COLUMNS,
            "predicted_max_bpm",
            *_ZONE_COLUMNS,
            f"end_instant - start_instant - {' - '.join(_ZONE_COLUMNS)} AS unzoned_seconds",
        )
    )


def _get_positive_duration_spans(parsed_workouts: DataFrame) -> DataFrame:
    return get_workout_spans(parsed_workouts).filter("end_instant > start_instant")


def _get_heart_rate_readings(parsed_records: DataFrame) -> DataFrame:
    hr_readings = readings(parsed_records, HEART_RATE).filter("value > 0")
    return hr_readings.selectExpr("subject_id", "start_instant AS at", "value AS bpm")
