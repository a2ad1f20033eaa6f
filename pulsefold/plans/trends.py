"""Weekly and weekday aggregates of the daily table, a gap-filled calendar, and correlations
between daily metrics.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    lead,
    try_subtract,
    unix_date,
    when,
)

from pulsefold.functions.numbers import round_for_comparison
from pulsefold.settings import DEFAULTS, SLEEP_COLUMNS

CORRELATED_METRICS = (
    "TotalWorkoutMinutes",
    "ActiveCaloriesBurned",
    "AvgRestingHeartRateBPM",
    "TotalSleepHours",
    "TotalSleepHoursNextNight",
)


def filter_days_with_next_day(daily: DataFrame) -> DataFrame:
    """Keep rows followed by the next calendar day, so next-night values never span a date gap."""
    next_date = lead("EndDate").over(
        Window.partitionBy("subject_id").orderBy("EndDate")
    )
    return (
        daily.withColumn("step", datediff(next_date, "EndDate"))
        .filter("step = 1")
        .drop("step")
    )


def weekly_summary(daily: DataFrame) -> DataFrame:
    """Aggregate the daily table by week, with the week-over-week change in workout minutes."""
    # Repartition by subject so the aggregation and the window share a single shuffle.
    partitioned = daily.repartition("subject_id")
    weekly = partitioned.groupBy("subject_id", "WeekEndingDate").agg(
        expr("count(*) AS days"),
        expr("count(TotalSleepHours) AS sleep_nights"),
        expr("avg(TotalSleepHours) AS mean_sleep_hours"),
        expr("avg(TotalCaloriesBurned) AS mean_calories"),
        expr("try_sum(TotalWorkoutMinutes) AS workout_minutes"),
        expr("sum(RunningMiles) AS running_miles"),
        expr("sum(Exercised) AS exercise_days"),
    )
    week_window = Window.partitionBy("subject_id").orderBy(unix_date("WeekEndingDate"))
    prev_week_minutes = F.max("workout_minutes").over(week_window.rangeBetween(-7, -7))
    return weekly.withColumn(
        "minutes_change", try_subtract("workout_minutes", prev_week_minutes)
    )


def weekday_profile(daily: DataFrame) -> DataFrame:
    """Compute weekday means per subject and overall. Overall rows have a null `subject_id`."""
    grouping_sets = [["subject_id", "Weekday"], ["Weekday"]]
    return daily.groupingSets(grouping_sets, "subject_id", "Weekday").agg(
        expr("count(*) AS days"),
        expr("avg(TotalSleepHours) AS mean_sleep_hours"),
        expr("avg(TotalCaloriesBurned) AS mean_calories"),
        expr("avg(TotalWorkoutMinutes) AS mean_workout_minutes"),
        expr("avg(Exercised) AS exercise_share"),
    )


def exercise_and_next_night_sleep(daily: DataFrame) -> DataFrame:
    """Summarize next-night sleep by stage for days with and without each type of training."""
    flag_entries = ", ".join(f"'{name}', {name}" for name in DEFAULTS.flags)
    stage_entries = ", ".join(
        f"'{name.removesuffix('SleepHours')}', {name}NextNight"
        for name in SLEEP_COLUMNS
    )
    return (
        filter_days_with_next_day(daily)
        .selectExpr("*", f"explode(map({stage_entries})) AS (stage, hours)")
        .filter("hours IS NOT NULL")
        .selectExpr("*", f"explode(map({flag_entries})) AS (indicator, flag)")
        .groupBy("indicator", "flag", "stage")
        .agg(
            expr("count(*) AS nights"),
            expr("count(DISTINCT subject_id) AS subjects"),
            expr("avg(hours) AS mean_hours"),
            expr("stddev_samp(hours) AS stddev_hours"),
        )
    )


def daily_metric_correlations(daily: DataFrame, min_days: int = 3) -> DataFrame:
    """Compute each subject's Pearson correlation for every pair of `CORRELATED_METRICS`.

    The result is null if fewer than `min_days` days have both metrics, or if either metric is
    constant over those days.
    """
    pair_exprs = [
        f"'{a}', '{b}', if({b} IS NULL, NULL, double({a})), if({a} IS NULL, NULL, double({b}))"
        for a, b in combinations(CORRELATED_METRICS, 2)
    ]
    stack_expr = f"stack({len(pair_exprs)}, {', '.join(pair_exprs)}) AS (metric_a, metric_b, a, b)"

    def has_variance(name: str) -> Column:
        return round_for_comparison(F.min(name)) < round_for_comparison(F.max(name))

    # Spark's corr() raises on a constant column in ANSI mode.
    pearson = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    is_defined = (count("a") >= min_days) & has_variance("a") & has_variance("b")
    return (
        daily.selectExpr("subject_id", stack_expr)
        .groupBy("subject_id", "metric_a", "metric_b")
        .agg(
            expr("count(a) AS days"),
            when(is_defined, expr(f"greatest(-1, least(1, {pearson}))")).alias(
                "correlation"
            ),
        )
    )


def filled_daily_calendar(daily: DataFrame, max_span: int = 7) -> DataFrame:
    """Return one row per calendar day between each subject's first and last date, for charting.

    Missing sleep and calories are linearly interpolated between observations at most `max_span`
    days apart.
    """
    date_window = Window.partitionBy("subject_id").orderBy("EndDate")
    calendar = (
        daily.withColumn(
            "until", coalesce(lead("EndDate").over(date_window) - 1, "EndDate")
        )
        .selectExpr(
            "*", "explode(sequence(unix_date(EndDate), unix_date(until))) AS day"
        )
        .selectExpr("*", "day = unix_date(EndDate) AS observed")
    )
    return calendar.select(
        "subject_id",
        expr("date_from_unix_date(day) AS calendar_date"),
        "observed",
        *_interpolate_column(
            "TotalSleepHours", max_span, "sleep_hours", "sleep_filled"
        ),
        *_interpolate_column(
            "TotalCaloriesBurned", max_span, "calories", "calories_filled"
        ),
    )


def _interpolate_column(
    column: str, max_span: int, name: str, flag_name: str
) -> tuple[Column, Column]:
    observed = expr(f"if(observed, {column}, NULL)")
    point_expr = (
        f"if(observed AND {column} IS NOT NULL, struct(day, {column} AS value), NULL)"
    )
    prev_point, next_point = (
        expr(
            f"{func}({point_expr}) IGNORE NULLS OVER (PARTITION BY subject_id ORDER BY day)"
        )
        for func in ("lag", "lead")
    )
    span = next_point["day"] - prev_point["day"]
    fraction = (col("day") - prev_point["day"]) / span
    interpolated = (
        prev_point["value"] + (next_point["value"] - prev_point["value"]) * fraction
    )
    fill_value = when(observed.isNull() & (span <= max_span), interpolated)
    return coalesce(observed, fill_value).alias(name), fill_value.isNotNull().alias(
        flag_name
    )
