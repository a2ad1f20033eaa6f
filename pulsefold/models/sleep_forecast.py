"""Forecast next-night sleep hours from a subject's daily features and sleep history.

Between-subject variance far exceeds night-to-night variance, so the forecast starts from the
subject's running median. A linear model then predicts the residual from that day's features. Two
devices can double-count a night's sleep, so the model is fitted with Huber loss, which penalizes
such outliers linearly rather than quadratically.
"""

from datetime import date
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    median,
    percentile,
    unix_date,
)

from pulsefold.models.linear import weighted_sum
from pulsefold.plans.trends import filter_days_with_next_day
from pulsefold.settings import DEFAULTS
from pulsefold.storage import materialize

# Fallback prior when there is no training data.
_DEFAULT_SLEEP_HOURS = 7.0
# The standard Huber threshold of 1.345 standard deviations, in units of median absolute error.
_HUBER_THRESHOLD = 1.345 * 1.4826
_IRLS_ITERATIONS = 2
_PREDICTORS = ("constant", "before_weekend", "training", "pull_to_prior")


def predict_next_night_sleep(
    daily: DataFrame, train_before: date = DEFAULTS.regimen_cutoff
) -> DataFrame:
    """Train on the days before `train_before` and predict next-night sleep for the remaining days.

    Feature selection uses the last quarter of the training days as a validation set.
    `baseline_hours`, the median of the training nights, is the benchmark for the forecast.
    """
    examples_df = materialize(_examples(daily))
    is_training = col("EndDate") < train_before
    # Totals are in tenths of an hour, so these exact quantiles run over few distinct values.
    baseline, validation_cutoff = (
        examples_df.filter(is_training)
        .selectExpr(
            "median(actual_hours)", "coalesce(percentile(unix_date(EndDate), 0.75), 0)"
        )
        .first()
    )
    prior = _DEFAULT_SLEEP_HOURS if baseline is None else baseline

    # Shrink the subject's median towards the prior, less so as more nights are observed.
    weight = expr("nights / (nights + 0.5D)")
    shrunk_median = coalesce(
        weight * col("own_median") + (1 - weight) * prior, lit(prior)
    )
    features_df = examples_df.withColumn("habit", shrunk_median).withColumns(
        {
            "constant": lit(1.0),
            "before_weekend": expr("double(Weekday IN ('Friday', 'Saturday'))"),
            "training": expr("asinh(coalesce(TotalWorkoutMinutes, 0) / 60)"),
            # The noisier the recordings, the more the fit shrinks towards the global median.
            "pull_to_prior": asinh(prior - col("habit")),
            "surprise": expr("actual_hours - habit"),
        }
    )
    train_df = features_df.filter(is_training)
    is_validation = unix_date("EndDate") > validation_cutoff
    mask = _choose_predictors(
        train_df.filter(~is_validation), train_df.filter(is_validation)
    )
    forecast = col("habit") + weighted_sum(
        _solve_normal_equations(_huber_products(train_df), mask), _PREDICTORS
    )

    return features_df.filter(~is_training).select(
        "subject_id",
        "EndDate",
        "actual_hours",
        lit(baseline).cast("double").alias("baseline_hours"),
        least(greatest(forecast, lit(0)), lit(24)).alias("predicted_hours"),
    )


def _examples(daily: DataFrame) -> DataFrame:
    history_window = Window.partitionBy("subject_id").orderBy("EndDate")
    history_columns = {
        "own_median": percentile("TotalSleepHours", 0.5).over(history_window),
        "nights": count("TotalSleepHours").over(history_window),
    }
    return (
        filter_days_with_next_day(daily.withColumns(history_columns))
        .filter("TotalSleepHoursNextNight IS NOT NULL")
        .selectExpr(
            "subject_id",
            "EndDate",
            "Weekday",
            "TotalSleepHours",
            "TotalWorkoutMinutes",
            *history_columns,
            "TotalSleepHoursNextNight AS actual_hours",
        )
    )


def _choose_predictors(
    train_df: DataFrame, validation_df: DataFrame
) -> tuple[bool, ...]:
    """Fit each predictor subset on `train_df`; return the mask with the lowest validation error."""
    gram = _huber_products(train_df)
    masks = list(product((False, True), repeat=len(_PREDICTORS)))
    errors = validation_df.agg(
        *(F.sum(_absolute_error(_solve_normal_equations(gram, mask))) for mask in masks)
    ).first()
    return masks[np.argmin([round(error or 0, 6) for error in errors])]


def _huber_products(df: DataFrame) -> np.ndarray:
    """Compute the Huber-weighted Gram matrix of the predictors and residual target using IRLS."""
    columns = (*_PREDICTORS, "surprise")
    median_abs_error = df.agg(median(F.round(F.abs("surprise"), 2))).first()[0]
    threshold = _HUBER_THRESHOLD * (median_abs_error or 1.0)
    slopes = np.zeros(len(_PREDICTORS))
    upper = np.zeros((len(columns), len(columns)))
    for _ in range(_IRLS_ITERATIONS):
        weight = threshold / greatest(_absolute_error(slopes), lit(threshold))
        sums = (
            F.sum(weight * col(a) * col(b))
            for a, b in combinations_with_replacement(columns, 2)
        )
        upper[np.triu_indices(len(columns))] = [
            value or 0.0 for value in df.agg(*sums).first()
        ]
        gram = upper + np.triu(upper, 1).T
        slopes = _solve_normal_equations(gram, (True,) * len(_PREDICTORS))
    return gram


def _solve_normal_equations(gram: np.ndarray, mask: tuple[bool, ...]) -> np.ndarray:
    # The pseudo-inverse assigns a zero slope to predictors that are masked out or always zero.
    return (
        np.linalg.pinv(gram[:-1, :-1] * np.outer(mask, mask), rcond=1e-9)
        @ gram[:-1, -1]
    )


def _absolute_error(slopes: np.ndarray) -> Column:
    return F.abs(col("surprise") - weighted_sum(slopes, _PREDICTORS))
