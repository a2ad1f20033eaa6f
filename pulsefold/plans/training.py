"""Training trends from the daily table: load, streaks, personal bests and regimen effects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    desc,
    expr,
    lag,
    lead,
    pmod,
    row_number,
    struct,
    try_sum,
    unix_date,
    when,
)

from pulsefold.functions.numbers import round_for_comparison
from pulsefold.operators.runs import consecutive_runs
from pulsefold.plans.reports import REGIMENS, regimen_days
from pulsefold.settings import DEFAULTS, Settings

# Short enough to avoid overflow within an epoch for any decay period of two days or more.
_EPOCH_DAYS = 256


def regimen_effect(daily: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute Welch's t-statistic of daily strength minutes for subjects with both regimens."""
    agg_exprs = [
        expr(
            f"{agg_func}(StrengthTrainingMinutes) FILTER (WHERE Regimen = '{regimen}')"
            f" AS {name}_{regimen.lower()}"
        )
        for name, agg_func in (
            ("days", "count"),
            ("mean", "avg"),
            ("variance", "var_samp"),
        )
        for regimen in REGIMENS
    ]
    welch_expr = (
        "try_divide(mean_b - mean_a, sqrt(variance_a / days_a + variance_b / days_b))"
    )
    return (
        regimen_days(daily, settings)
        .groupBy("subject_id")
        .agg(*agg_exprs)
        .filter("days_a > 0 AND days_b > 0")
        .withColumn("t_statistic", expr(welch_expr))
        .drop("variance_a", "variance_b")
    )


def rolling_training_load(daily: DataFrame) -> DataFrame:
    """Compute rolling 7- and 28-day training minutes, the load ratio and 7-day mean sleep.

    Windows span calendar days, not rows.
    """
    day_window = Window.partitionBy("subject_id").orderBy("day")
    window_7d = day_window.rangeBetween(-6, 0)
    window_28d = day_window.rangeBetween(-27, 0)
    total_minutes = try_sum("TotalWorkoutMinutes")
    return (
        daily.withColumn("day", unix_date("EndDate"))
        .withColumns(
            {
                "minutes_7d": total_minutes.over(window_7d),
                "minutes_28d": total_minutes.over(window_28d),
                "observed_days_28d": count("*").over(window_28d),
                "sleep_hours_7d": avg("TotalSleepHours").over(window_7d),
            }
        )
        .selectExpr(
            "subject_id",
            "EndDate",
            "minutes_7d",
            "minutes_28d",
            "observed_days_28d",
            "try_divide(4D * minutes_7d, minutes_28d) AS load_ratio",
            "sleep_hours_7d",
        )
    )


def exercise_streaks(daily: DataFrame) -> DataFrame:
    """Find each subject's consecutive training days. Flag the longest streak, earliest on ties."""
    streaks = consecutive_runs(
        daily.filter("Exercised = 1"), ["subject_id"], unix_date("EndDate")
    )
    rank_window = Window.partitionBy("subject_id").orderBy(desc("days"), "first_date")
    return (
        streaks.agg(
            expr("min(EndDate) AS first_date"),
            expr("max(EndDate) AS last_date"),
            expr("count(*) AS days"),
            expr("try_sum(TotalWorkoutMinutes) AS minutes"),
        )
        .withColumn("is_longest", row_number().over(rank_window) == 1)
        .drop("run")
    )


def running_personal_bests(daily: DataFrame) -> DataFrame:
    """Return the days a subject set a personal best in running distance, duration or ascent."""
    measures = ["RunningMiles", "RunningMinutes", "RunningMetersAscended"]
    date_window = Window.partitionBy("subject_id", "measure").orderBy("EndDate")
    previous_max = F.max("level").over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Unlike unpivot(), explode() preserves the daily table's partitioning by subject.
    map_entries = ", ".join(f"'{name}', double({name})" for name in measures)
    return (
        daily.selectExpr(
            "subject_id", "EndDate", f"explode(map({map_entries})) AS (measure, value)"
        )
        .withColumn("level", round_for_comparison(col("value")))
        .filter("value > 0 AND level > 0")
        .withColumn("best_before", previous_max)
        .filter("level > coalesce(best_before, 0)")
        .select(
            "subject_id",
            "measure",
            "EndDate",
            "value",
            lag("value").over(date_window).alias("previous_best"),
            lag("EndDate").over(date_window).alias("previous_date"),
        )
    )


def fitness_and_fatigue(
    daily: DataFrame, fitness_days: int = 42, fatigue_days: int = 7
) -> DataFrame:
    """Compute fitness and fatigue as exponential moving averages (EMAs) of training minutes.

    Missing days count as rest days. Each calendar day moves an n-day EMA by 1/n towards that
    day's load. In closed form this is a cumulative sum of loads scaled by powers of the decay
    factor, which would overflow on a long history. The sum therefore resets every epoch, and the
    decayed final value of each prior epoch is added back.
    """
    if min(fitness_days, fatigue_days) < 2:
        raise ValueError("An average needs at least two days")
    decay = {"fitness": 1 - 1 / fitness_days, "fatigue": 1 - 1 / fatigue_days}
    day = col("day")
    day_offset = pmod("day", _EPOCH_DAYS)
    epoch_window = Window.partitionBy("subject_id", "epoch").orderBy("day")
    preceding_window = (
        Window.partitionBy("subject_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def compute_epoch_ema(name: str) -> Column:
        scaled = col("load_minutes") / F.pow(decay[name], day_offset)
        return (
            F.sum(scaled).over(epoch_window)
            * F.pow(decay[name], day_offset)
            * (1 - decay[name])
        )

    def add_prior_epochs(name: str) -> Column:
        def add_decayed(acc: Column, epoch_end: Column) -> Column:
            return acc + epoch_end[name] * F.pow(decay[name], day - epoch_end["day"])

        return aggregate("earlier", col(name), add_decayed).alias(name)

    return (
        daily.selectExpr(
            "*", "TotalWorkoutMinutes AS load_minutes", "unix_date(EndDate) AS day"
        )
        .repartition("subject_id")
        .withColumn("epoch", day - day_offset)
        .withColumns({name: compute_epoch_ema(name) for name in decay})
        .withColumn(
            "final", when(lead(day).over(epoch_window).isNull(), struct("day", *decay))
        )
        .withColumn("earlier", collect_list("final").over(preceding_window))
        .select("subject_id", "EndDate", "load_minutes", *map(add_prior_epochs, decay))
    )
