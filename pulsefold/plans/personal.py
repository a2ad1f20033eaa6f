"""Daily summaries and box plots computed with per-subject settings."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, floor, lit, when

from pulsefold.functions.sleep import is_sleep
from pulsefold.functions.times import HOUR, local_date
from pulsefold.operators.columns import filter_from_date
from pulsefold.operators.quantiles import five_number_summary
from pulsefold.plans.daily import (
    attach_workout_metrics,
    build_daily_summary,
    add_record_metrics,
    compute_workout_metrics,
)
from pulsefold.plans.day_sums import (
    DAY_KEY,
    merge_daily_sums,
    aggregate_daily_records,
    aggregate_daily_workouts,
)
from pulsefold.plans.normalize import parse_records
from pulsefold.plans.reports import regimen_of_day
from pulsefold.settings import DEFAULTS, Settings


def with_subject_settings(
    df: DataFrame, subjects: DataFrame, defaults: Settings, *names: str
) -> DataFrame:
    """Join the named subject settings, using `defaults` for null values and unknown subjects."""
    resolved_settings = {
        name: coalesce(name, lit(getattr(defaults, name))) for name in names
    }
    return df.join(
        subjects.select("subject_id", *names), "subject_id", "left"
    ).withColumns(resolved_settings)


def with_cohort(df: DataFrame, subjects: DataFrame) -> DataFrame:
    """Add the `sex` and `birth_decade` of each row's subject; null where unknown."""
    cohorts = subjects.selectExpr(
        "subject_id",
        "sex",
        "year(birth_date) - pmod(year(birth_date), 10) AS birth_decade",
    )
    return df.join(cohorts, "subject_id", "left")


def personal_daily_summary(
    raw_records: DataFrame,
    workouts: DataFrame,
    subjects: DataFrame,
    defaults: Settings = DEFAULTS,
) -> DataFrame:
    """Build the daily table using each subject's sleep shift and minimum date.

    Resting heart rate is aggregated as a mean. Shifts are whole hours, so sleep is pre-aggregated
    by local hour before it is joined with `subjects` and assigned to a day. Only these aggregates
    are shuffled, never individual records.
    """
    unshifted = parse_records(
        raw_records, replace(defaults, sleep_shift_hours=0)
    ).withColumn(
        "sleep_hour", when(is_sleep(col("raw_value")), floor(col("end_clock") / HOUR))
    )
    hourly_sums = aggregate_daily_records(unshifted, defaults, [*DAY_KEY, "sleep_hour"])

    sleep_date = local_date(expr("sleep_hour + sleep_shift_hours") * HOUR)
    enriched = with_subject_settings(
        hourly_sums, subjects, defaults, "sleep_shift_hours", "min_date"
    )
    enriched = enriched.withColumn("end_date", coalesce(sleep_date, "end_date"))
    filtered = filter_from_date(enriched, "end_date", col("min_date"))
    daily_sums = merge_daily_sums(
        filtered.drop("sleep_hour", "sleep_shift_hours", "min_date")
    )

    record_metrics = add_record_metrics(
        daily_sums, replace(defaults, resting_heart_rate="mean")
    )
    workout_metrics = compute_workout_metrics(
        aggregate_daily_workouts(workouts, defaults), defaults
    )
    return build_daily_summary(
        attach_workout_metrics(record_metrics, workout_metrics, defaults), defaults
    )


def personal_boxplots(
    daily: DataFrame, subjects: DataFrame, defaults: Settings = DEFAULTS
) -> DataFrame:
    """Compute the weekly sleep and regimen box plots in one pass, using per-subject cutoffs."""
    enriched = with_subject_settings(
        daily, subjects, defaults, "weeks_after", "regimen_cutoff"
    )
    unpivoted = enriched.withColumn(
        "regimen", regimen_of_day(col("regimen_cutoff"))
    ).selectExpr(
        "subject_id",
        """
        stack(3,
            'sleep', if(WeekEndingDate > weeks_after, string(WeekEndingDate), NULL),
                TotalSleepHours,
            'regimen', 'A', if(regimen = 'A', double(StrengthTrainingMinutes), NULL),
            'regimen', 'B', if(regimen = 'B', double(StrengthTrainingMinutes), NULL)
        ) AS (report, label, value)
        """,
    )
    return five_number_summary(
        unpivoted.filter("label IS NOT NULL"),
        ["subject_id", "report", "label"],
        "value",
        expr("count(value) AS days"),
    )
