"""Exact least-squares regression and Mahalanobis scoring, built on `compute_moments`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lit, map_from_arrays

from pulsefold.operators.moments import compute_moments
from pulsefold.plans.metrics import readings
from pulsefold.plans.trends import filter_days_with_next_day
from pulsefold.settings import DEFAULTS
from pulsefold.storage import materialize
from pulsefold.vocabulary import RESTING_HEART_RATE, VO2MAX

# The 99th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 11.345


def weighted_sum(weights: Sequence[float], columns: Sequence[str]) -> Column:
    """Return the dot product of constant `weights` and `columns`."""
    return sum(
        float(weight) * col(name) for weight, name in zip(weights, columns, strict=True)
    )


def training_effect_on_sleep(daily: DataFrame) -> DataFrame:
    """Regress next-night sleep hours on training minutes per activity, with subject fixed effects.

    Slopes are shared and each subject has their own intercept. Slopes are null if not unique.
    """
    terms = [activity.minutes for activity in DEFAULTS.activities]
    moments = compute_moments(
        filter_days_with_next_day(daily),
        [*terms, "TotalSleepHoursNextNight"],
        ["subject_id"],
    )
    slopes = moments.slopes()
    values = [None] * len(terms) if slopes is None else slopes.tolist()
    slope_by_term = map_from_arrays(lit(terms), lit(values).cast("array<double>"))
    return daily.sparkSession.range(1, numPartitions=1).select(
        explode(slope_by_term).alias("term", "hours_per_minute"),
        lit(moments.rows).cast("long").alias("examples"),
        lit(moments.groups).cast("long").alias("subjects"),
    )


def estimate_vo2max(
    records: DataFrame, subjects: DataFrame, year: int = 2025
) -> DataFrame:
    """Estimate VO2 max by linear regression on resting heart rate, age in `year` and sex.

    Fits on subjects with a reading and predicts for all. Estimates are null without a unique fit.
    """
    features_df = materialize(
        readings(records, RESTING_HEART_RATE, VO2MAX)
        .groupBy("subject_id")
        .agg(
            expr(
                f"avg(value) FILTER (WHERE type = '{RESTING_HEART_RATE}') AS resting_bpm"
            ),
            expr(f"avg(value) FILTER (WHERE type = '{VO2MAX}') AS measured_vo2max"),
        )
        .join(subjects, "subject_id")
        .filter("resting_bpm IS NOT NULL AND birth_date IS NOT NULL")
        .select(
            "subject_id",
            "resting_bpm",
            (year - F.year("birth_date")).alias("age"),
            expr("if(sex = 'Male', 1, 0) AS is_male"),
            "measured_vo2max",
        )
    )
    predictors = ["resting_bpm", "age", "is_male"]
    moments = compute_moments(features_df, [*predictors, "measured_vo2max"])
    estimate = lit(None).cast("double")
    if (slopes := moments.slopes()) is not None:
        estimate = weighted_sum(slopes, predictors) + moments.intercept(slopes)
    return features_df.withColumn("estimated_vo2max", estimate)


def score_daily_anomalies(daily: DataFrame, min_days: int = 7) -> DataFrame:
    """Compute a daily anomaly score from each subject's sleep, activity and resting heart rate.

    The score is the squared Mahalanobis distance from the subject's own means, using a pooled
    covariance matrix, and is null if that matrix is singular. `daily` should include the mean
    resting heart rate. Subjects with fewer than `min_days` complete days are excluded.
    """
    metrics = ["TotalSleepHours", "ActiveCaloriesBurned", "AvgRestingHeartRateBPM"]
    subject_window = Window.partitionBy("subject_id")
    centered_df = materialize(
        daily.dropna(subset=metrics)
        .select(
            "subject_id",
            "EndDate",
            count("*").over(subject_window).alias("days"),
            *(
                (col(name) - avg(name).over(subject_window)).alias(name)
                for name in metrics
            ),
        )
        .filter(col("days") >= min_days)
    )
    score = lit(None).cast("double")
    if (precision := compute_moments(centered_df, metrics).precision()) is not None:
        score = sum(
            col(m) * weighted_sum(row, metrics) for m, row in zip(metrics, precision)
        )
    return centered_df.select("subject_id", "EndDate", score.alias("score")).withColumn(
        "is_unusual", col("score") > ANOMALY_THRESHOLD
    )
