"""Aggregates and distributions for all metric types, supplementing the daily table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    sequence,
    timestamp_seconds,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from pulsefold.functions.numbers import parse_number
from pulsefold.functions.sums import exact_sum
from pulsefold.functions.text import relabel, split_quantity
from pulsefold.functions.times import DAY, HOUR, week_ending
from pulsefold.operators.columns import with_pushdown_barrier
from pulsefold.operators.quantiles import FIVE_NUMBERS, large_group_quantiles
from pulsefold.plans.day_sums import DAY_KEY
from pulsefold.plans.normalize import filter_by_duration, filter_by_type, timed
from pulsefold.vocabulary import ACTIVE_ENERGY, BASAL_ENERGY, RUNNING


def readings(records: DataFrame, *types: str) -> DataFrame:
    """Return records with valid timestamps and a non-null value, filtered to `types` if given."""
    filtered = (
        filter_by_type(records, *types) if types else records.filter("type IS NOT NULL")
    )
    return with_pushdown_barrier(timed(filtered), "value").filter("value IS NOT NULL")


def daily_metric_totals(records: DataFrame) -> DataFrame:
    """Compute counts, exact total, mean, min and max per subject, day, type and unit."""
    total = exact_sum(col("value"))
    return (
        timed(records)
        .filter("type IS NOT NULL")
        .groupBy(*DAY_KEY, "type", "unit")
        .agg(
            expr("count(*) AS record_count"),
            expr("count(value) AS value_count"),
            coalesce(total, lit(0.0)).alias("total"),
            try_divide(total, count("value")).alias("mean"),
            expr("min(value) AS minimum"),
            expr("max(value) AS maximum"),
        )
    )


def metric_five_number_summary(records: DataFrame) -> DataFrame:
    """Compute the exact five-number summary per type and unit across all subjects' readings."""
    return large_group_quantiles(
        readings(records), ["type", "unit"], "value", FIVE_NUMBERS
    )


def approx_metric_boxplots(records: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate weekly box plots per type and unit in one shuffle, using mergeable sketches.

    Count, Min and Max are exact. Quartiles have a relative rank error of at most 1/`accuracy`.
    """
    group_keys = ["type", "unit", "WeekEndingDate"]
    return (
        _with_week_ending(readings(records))
        .groupBy(*group_keys)
        .agg(
            expr("count(*) AS readings"),
            expr("min(value) AS Min"),
            percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("box"),
            expr("max(value) AS Max"),
        )
        .selectExpr(
            *group_keys,
            "readings",
            "Min",
            "box[0] AS Q1",
            "box[1] AS Median",
            "box[2] AS Q3",
            "Max"
        )
    )


def approx_active_subjects(records: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct subjects per type, weekly and over a rolling four-week window.

    Each week uses one HyperLogLog sketch of 2**`sketch_bits` buckets (about 1% error by default).
    The rolling estimate merges the weekly sketches, so records are scanned only once.
    """
    weekly_sketches = (
        _with_week_ending(timed(records).filter("type IS NOT NULL"))
        .groupBy("type", "WeekEndingDate")
        .agg(
            expr("count(*) AS record_count"),
            # Hash the ID first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("subject_id"), sketch_bits).alias("people"),
        )
    )
    four_week_window = (
        Window.partitionBy("type")
        .orderBy(unix_date("WeekEndingDate"))
        .rangeBetween(-21, 0)
    )
    return weekly_sketches.select(
        "type",
        "WeekEndingDate",
        "record_count",
        hll_sketch_estimate("people").alias("subjects_week"),
        hll_sketch_estimate(hll_union_agg("people").over(four_week_window)).alias(
            "subjects_4_weeks"
        ),
    )


def latest_readings(parsed_records: DataFrame) -> DataFrame:
    """Return the latest value and the number of `readings` per subject and type.

    Ties on end time are broken by value descending, then unit ascending with nulls last.
    """
    latest_expr = """
        min(struct(
            -end_instant AS age, -value AS negated, unit IS NULL AS unitless, unit
        )) AS latest
    """
    return (
        readings(parsed_records)
        .groupBy("subject_id", "type")
        .agg(expr(latest_expr), expr("count(*) AS readings"))
        .selectExpr(
            "subject_id",
            "type",
            "timestamp_seconds(-latest.age) AS measured_at",
            "-latest.negated AS value",
            "latest.unit",
            "readings",
        )
    )


def daily_totals_in_base_units(
    records: DataFrame, parsed_workouts: DataFrame, unit_factors: DataFrame
) -> DataFrame:
    """Sum daily energy (kcal), workout time (minutes), and running distance and ascent (meters).

    Amounts with no conversion factor to the metric's base unit are counted as `unconverted`.
    """
    metric_names = {ACTIVE_ENERGY: "active_energy", BASAL_ENERGY: "basal_energy"}
    energy_metrics = (
        readings(records, *metric_names)
        .withColumn("metric", relabel(col("type"), metric_names))
        .selectExpr(
            *DAY_KEY, "metric", "'kcal' AS base_unit", "value AS amount", "unit"
        )
    )

    is_run = col("workout_activity_type") == RUNNING
    ascent, ascent_unit = split_quantity(col("raw_elevation.value"))
    unrounded_columns = {
        "time": parse_number(col("raw_duration")),
        "distance": when(is_run, parse_number(col("raw_distance.sum"))),
        "ascent": when(is_run, parse_number(ascent)),
        "ascent_unit": ascent_unit,
    }
    unpivot_expr = """
        stack(3,
            'workout_time', 'min', time, duration_unit,
            'running_distance', 'm', distance, raw_distance.unit,
            'running_ascent', 'm', ascent, ascent_unit
        ) AS (metric, base_unit, amount, unit)
    """
    workout_metrics = (
        timed(parsed_workouts)
        .withColumns(unrounded_columns)
        .selectExpr(*DAY_KEY, unpivot_expr)
    )

    return (
        energy_metrics.unionByName(workout_metrics.filter("amount IS NOT NULL"))
        .groupBy(*DAY_KEY, "metric", "base_unit", "unit")
        .agg(expr("sum(amount) AS amount"), expr("count(*) AS amounts"))
        .join(unit_factors, ["unit", "base_unit"], "left")
        .groupBy(*DAY_KEY, "metric")
        .agg(
            expr("sum(amount * factor) AS total"),
            expr("sum(if(factor IS NULL, 0, amounts)) AS converted"),
            expr("sum(if(factor IS NULL, amounts, 0)) AS unconverted"),
        )
    )


def hourly_active_energy(parsed_records: DataFrame) -> DataFrame:
    """Aggregate active energy per subject, UTC hour and unit.

    Records lasting up to a day are prorated across the hours they overlap. Devices worn together
    measure the same activity, so `energy` is the largest per-device total, while
    `energy_all_sources` is the sum across devices.
    """
    start = col("start_instant")
    end = col("end_instant")
    hours = sequence(floor(start / HOUR), floor(greatest(start, end - 1) / HOUR))
    hour_start = col("hour") * HOUR
    overlap = least(end, hour_start + HOUR) - greatest(start, hour_start)
    overlap_fraction = coalesce(try_divide(overlap, "elapsed_seconds"), lit(1.0))
    group_keys = ["subject_id", "hour_start", "unit"]
    return (
        filter_by_duration(readings(parsed_records, ACTIVE_ENERGY), 0, DAY)
        .withColumn("hour", explode(hours))
        .withColumn("hour_start", timestamp_seconds(hour_start))
        .groupBy(*group_keys, "source_name")
        .agg(F.sum(col("value") * overlap_fraction).alias("measured"))
        .groupBy(*group_keys)
        .agg(
            expr("count(*) AS sources"),
            expr("max(measured) AS energy"),
            expr("sum(measured) AS energy_all_sources"),
        )
    )


def _with_week_ending(records: DataFrame) -> DataFrame:
    return records.withColumn("WeekEndingDate", week_ending(col("end_date")))
