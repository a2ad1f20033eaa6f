"""Tests that validate models and sketches against NumPy, brute force or held-out data."""

import math
import random
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, regexp_replace, when

from pulsefold.models import sleep_staging
from pulsefold.models.activity_classifier import CLASSES, classify_workout_activity
from pulsefold.models.regimens import assign_segment_ids
from pulsefold.models.sleep_forecast import predict_next_night_sleep
from pulsefold.models.training_styles import cluster_subjects
from pulsefold.plans.metrics import approx_active_subjects
from pulsefold.plans.normalize import parse_records, parse_workouts
from pulsefold.plans.sleep import sleep_segments
from pulsefold.plans.training import fitness_and_fatigue
from pulsefold.queries import metrics, models
from pulsefold.queries.inputs import Inputs
from pulsefold.settings import DEFAULTS
from pulsefold.storage import materialize
from tests.builders import make_input_df, workout
from tests.compare import assert_rows_equal, run_reference_query, rows

CUTOFF_DATE = date(2024, 12, 31)
ACTIVITY_MINUTES = [activity.minutes for activity in DEFAULTS.activities]


def to_tuples(pdf: pd.DataFrame, *columns):
    selected = pdf[list(columns)].astype(object)
    return list(
        selected.where(selected.notna(), None).itertuples(index=False, name=None)
    )


def get_days_with_next_night_sleep(data_dir) -> pd.DataFrame:
    daily = run_reference_query("daily_summary", data_dir).to_pandas()
    day_keys = dict.fromkeys(to_tuples(daily, "subject_id", "EndDate"))
    has_next_day = [
        (subject, day + timedelta(1)) in day_keys for subject, day in day_keys
    ]
    return daily[has_next_day].dropna(subset="TotalSleepHoursNextNight")


def brute_force_split(values):
    def cost(segment):
        mean = Fraction(sum(segment), len(segment))
        return sum((value - mean) ** 2 for value in segment)

    splits = [
        (cost(values[:i]) + cost(values[i:]), i) for i in range(4, len(values) - 3)
    ]
    if not splits or min(splits)[0] >= Fraction(4, 5) * cost(values):
        return [values]
    return brute_force_split(values[: min(splits)[1]]) + brute_force_split(
        values[min(splits)[1] :]
    )


def test_segment_ids_match_brute_force_including_ties():
    rng = random.Random(5)
    for _ in range(300):
        values = rng.choices([1, 1, 2, 4], k=rng.randrange(24))
        expected = [
            n
            for n, segment in enumerate(brute_force_split(values), start=1)
            for _ in segment
        ]
        assert assign_segment_ids(values, 4, Fraction(4, 5)) == expected


def test_regimen_change_points_match_brute_force_per_subject(spark, data_dir):
    days = (
        run_reference_query("regimen_days", data_dir).to_pandas().sort_values("EndDate")
    )
    expected = []
    for subject, group in days.groupby("subject_id"):
        dates = group.EndDate.tolist()
        for segment_id, segment in enumerate(
            brute_force_split(group.StrengthTrainingMinutes.tolist()), start=1
        ):
            segment_dates = dates[: len(segment)]
            dates = dates[len(segment) :]
            expected.append(
                (
                    subject,
                    segment_id,
                    segment_dates[0],
                    segment_dates[-1],
                    len(segment),
                    np.mean(segment),
                )
            )
    assert_rows_equal(models.regimen_change_points(spark, data_dir), expected)


def test_training_effect_matches_least_squares_with_subject_dummies(spark, data_dir):
    nights = get_days_with_next_night_sleep(data_dir)
    dummies = pd.get_dummies(nights.subject_id)
    design_matrix = np.hstack([nights[list(ACTIVITY_MINUTES)], dummies]).astype(float)
    slopes = np.linalg.lstsq(design_matrix, nights.TotalSleepHoursNextNight)[0]
    assert_rows_equal(
        models.training_effect_on_sleep(spark, data_dir),
        [
            (term, slope, *dummies.shape)
            for term, slope in zip(ACTIVITY_MINUTES, slopes)
        ],
    )


def test_vo2max_estimate_is_null_when_regression_is_underdetermined(spark, hostile_dir):
    assert (
        rows(models.estimate_vo2max(spark, hostile_dir), "estimated_vo2max")
        == [(None,)] * 3
    )


def test_daily_anomaly_scores_match_squared_mahalanobis_distance(spark, data_dir):
    days = (
        run_reference_query("record_days", data_dir).to_pandas().query("not personal")
    )
    days = days.assign(
        slept=days.CoreSleepHours + days.DeepSleepHours + days.REMSleepHours
    )
    features = ["slept", "ActiveCaloriesBurned", "resting_mean"]
    days = days[days.end_date >= date(2024, 1, 1)].dropna(subset=features)
    days = days.groupby("subject_id").filter(lambda group: len(group) >= 7)
    deviations = (
        days[features] - days.groupby("subject_id")[features].transform("mean")
    ).values
    precision = np.linalg.inv(deviations.T @ deviations / len(days))
    scores = ((deviations @ precision) * deviations).sum(axis=1)
    days = days.assign(score=scores, unusual=scores > 11.345)
    assert_rows_equal(
        models.unusual_days(spark, data_dir),
        to_tuples(days, "subject_id", "end_date", "score", "unusual"),
    )


def test_fitness_and_fatigue_match_recurrence_over_decades(spark):
    rng = random.Random(2)
    fitness, fatigue, expected = 0.0, 0.0, []
    for offset in range(12_000):
        is_observed = rng.random() < 0.2 and not 3000 < offset < 3700
        load = rng.randrange(200) if is_observed else 0
        fitness = (41 * fitness + load) / 42
        fatigue = (6 * fatigue + load) / 7
        if is_observed:
            expected.append(
                ("ann", date(1960, 1, 1) + timedelta(offset), load, fitness, fatigue)
            )
    schema = "subject_id string, EndDate date, TotalWorkoutMinutes long"
    daily_df = spark.createDataFrame([row[:3] for row in expected], schema)
    assert_rows_equal(fitness_and_fatigue(daily_df), expected)


def test_sleep_forecast_outperforms_median_baseline_on_holdout(spark, sample_dir):
    result = models.predict_next_night_sleep(spark, sample_dir).toArrow()

    nights = get_days_with_next_night_sleep(sample_dir)
    baseline = nights[nights.EndDate < CUTOFF_DATE].TotalSleepHoursNextNight.median()
    holdout = nights[nights.EndDate >= CUTOFF_DATE].assign(baseline=baseline)
    assert_rows_equal(
        result.drop_columns("predicted_hours"),
        to_tuples(
            holdout, "subject_id", "EndDate", "TotalSleepHoursNextNight", "baseline"
        ),
    )
    forecast = result.to_pandas()
    median_abs_error = (forecast.predicted_hours - forecast.actual_hours).abs().median()
    assert median_abs_error <= 0.75 * (baseline - forecast.actual_hours).abs().median()


def test_sleep_forecast_does_not_leak_future_data(spark, sample_dir):
    as_of_date = date(2025, 1, 8)
    daily_df = materialize(Inputs(spark, sample_dir).daily)
    end_date = col("EndDate")
    perturbed_df = daily_df.withColumns(
        {
            name: col(name) + when(is_future, 5).otherwise(0)
            for name, is_future in [
                ("TotalSleepHours", end_date > as_of_date),
                ("TotalWorkoutMinutes", end_date > as_of_date),
                ("TotalSleepHoursNextNight", end_date >= as_of_date),
            ]
        }
    )
    original_forecast, perturbed_forecast = (
        predict_next_night_sleep(df).where(end_date <= as_of_date).drop("actual_hours")
        for df in (daily_df, perturbed_df)
    )
    assert_rows_equal(perturbed_forecast, rows(original_forecast))


def test_models_return_fallback_predictions_without_training_data(spark, hostile_dir):
    inputs = Inputs(spark, hostile_dir)
    early_cutoff = date(2000, 1, 1)
    forecast = predict_next_night_sleep(inputs.daily, early_cutoff).toPandas()
    assert len(forecast) and forecast.predicted_hours.between(0, 24).all()
    assert forecast.baseline_hours.isna().all()
    predictions = classify_workout_activity(inputs.workouts, early_cutoff)
    assert set(rows(predictions, "predicted_class")) == {("Other",)}


def test_classifier_labels_all_holdout_and_unlabelled_workouts(spark, data_dir):
    expected = []
    for row in run_reference_query("parsed_workouts", data_dir).to_pylist():
        activity = row["workout_activity_type"]
        label = (activity if activity in CLASSES else "Other") if activity else None
        if row["timed"] and (label is None or row["end_date"] >= CUTOFF_DATE):
            expected.append(
                (row["subject_id"], row["started_at"], row["ended_at"], label)
            )
    result = models.classify_workout_activity(spark, data_dir).toArrow()
    assert_rows_equal(result.drop_columns("predicted_class"), expected)
    assert set(result["predicted_class"].to_pylist()) <= set(CLASSES)


@pytest.mark.parametrize(
    ("activity", "label"), [("Walking", "Other"), ("Running", "Running")]
)
def test_classifier_trains_on_single_workout(spark, activity, label):
    workouts = [
        workout(activity, 9, "2024-12-01 08:00", "2024-12-01 08:09", ["1e308"]),
        workout("", None, "2024-12-02 08:00", "2024-12-02 08:00"),
    ]
    predictions = classify_workout_activity(
        parse_workouts(make_input_df(spark, "raw_workouts", workouts))
    )
    assert rows(predictions, "actual_class", "predicted_class") == [(None, label)]


def test_classifier_meets_accuracy_threshold_on_holdout(spark, sample_dir):
    labelled = models.classify_workout_activity(spark, sample_dir).toPandas().dropna()
    assert (labelled.actual_class == labelled.predicted_class).mean() >= 0.85


def test_clustering_converges_with_low_inertia(spark, sample_dir):
    subjects = (
        models.cluster_subjects(spark, sample_dir).toPandas().set_index("subject_id")
    )
    shares = subjects.filter(like="_share")

    workouts = (
        run_reference_query("parsed_workouts", sample_dir)
        .to_pandas()
        .query("timed and duration > 0")
    )
    is_run = (workouts.workout_activity_type == "Running").groupby(workouts.subject_id)
    assert subjects.workouts.to_dict() == is_run.size().to_dict()
    assert subjects.running_share.to_dict() == is_run.mean().to_dict()
    assert np.allclose(shares.sum(axis=1), 1)

    centers = shares.groupby(subjects.cluster_id).mean()
    assert list(centers.index) == [0, 1, 2, 3, 4]
    distances = ((shares.values[:, None] - centers.values) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == subjects.cluster_id).all()
    assert (
        distances.min(axis=1).sum()
        <= 0.3 * ((shares - shares.mean()) ** 2).values.sum()
    )


@pytest.mark.parametrize("styles", [1, 3, 5])
def test_up_to_k_training_styles_get_separate_clusters(spark, styles):
    activities = [CLASSES[0]] * 200 + list(CLASSES[1:styles])
    workouts = [
        workout(activity, 9, "2024-12-30 08:00", "2024-12-30 08:09", subject_id=str(i))
        for i, activity in enumerate(activities)
    ]
    subjects = cluster_subjects(
        parse_workouts(make_input_df(spark, "raw_workouts", workouts))
    )
    cluster_ids = rows(subjects.drop("subject_id").distinct(), "cluster_id")
    assert len(cluster_ids) == len(set(cluster_ids)) == styles


def test_estimated_stages_exactly_cover_unstaged_nights(spark, data_dir):
    segments = (
        run_reference_query("sleep_segments", data_dir)
        .to_pandas()
        .query("stage != 'Awake'")
    )
    night_keys = ["subject_id", "end_date"]
    unstaged = segments.drop_duplicates().groupby(night_keys)
    unstaged = unstaged.filter(lambda group: (group.stage == "AsleepUnspecified").all())
    expected = unstaged.groupby(night_keys, as_index=False).agg(
        {"started_at": "min", "ended_at": "max", "elapsed_seconds": "sum"}
    )

    estimated = models.stage_unspecified_sleep(spark, data_dir)

    actual = estimated.groupBy(*night_keys).agg(
        F.min("started_at"), F.max("ended_at"), F.sum("seconds")
    )
    assert len(expected) > 0
    assert set(rows(actual)) == set(to_tuples(expected, *expected.columns))
    assert set(rows(estimated, "stage")) == {(stage,) for stage in sleep_staging.STAGES}
    totals = sleep_staging.estimated_sleep_totals(estimated).toPandas().merge(expected)
    assert np.allclose(totals.TotalSleepHours, totals.elapsed_seconds / 3600, atol=0.15)


def mask_holdout_sleep_stages(spark, sample_dir):
    """Return the records, the holdout predicate and a copy with holdout stages unspecified."""
    records = parse_records(Inputs(spark, sample_dir).raw_records)
    is_holdout = expr("day(end_date) % 4 = 0")
    unspecified = regexp_replace(
        "raw_value", "Asleep(Core|Deep|REM)$", "AsleepUnspecified"
    )
    masked = records.withColumn(
        "raw_value", coalesce(when(is_holdout, unspecified), "raw_value")
    )
    return records, is_holdout, masked


def test_sleep_staging_per_second_accuracy_exceeds_constant_baseline(spark, sample_dir):
    records, is_holdout, masked = mask_holdout_sleep_stages(spark, sample_dir)
    night_keys = ["subject_id", "end_date", "source_name"]
    ground_truth = sleep_segments(records, *sleep_staging.STAGES).where(is_holdout)
    ground_truth = (
        ground_truth.select(*night_keys, "stage", "start_instant", "end_instant")
        .distinct()
        .toPandas()
    )

    def compute_accuracy(**options):
        estimated = sleep_staging.stage_unspecified_sleep(masked, **options).selectExpr(
            *night_keys,
            "stage AS guess",
            "unix_seconds(started_at) AS a",
            "unix_seconds(ended_at) AS b",
        )
        pairs = ground_truth.merge(estimated.toPandas(), on=night_keys)
        overlap = np.minimum(pairs.b, pairs.end_instant) - np.maximum(
            pairs.a, pairs.start_instant
        )
        return np.average(pairs.stage == pairs.guess, weights=overlap.clip(lower=0))

    stage_seconds = (
        (ground_truth.end_instant - ground_truth.start_instant)
        .groupby(ground_truth.stage)
        .sum()
    )
    # Always predicting the most common stage is the best that constant stage proportions can do.
    majority_accuracy = stage_seconds.max() / stage_seconds.sum()
    assert (
        compute_accuracy(prior_seconds=1e30)
        < majority_accuracy
        < compute_accuracy() - 0.03
    )


def test_estimated_stage_hours_have_low_error_on_holdout(spark, sample_dir):
    records, is_holdout, masked = mask_holdout_sleep_stages(spark, sample_dir)

    def sum_stage_hours(segments, duration_col):
        night_keys = ["subject_id", "end_date"]
        durations = (
            segments.where(is_holdout)
            .select(*night_keys, "stage", duration_col)
            .toPandas()
        )
        return durations.pivot_table(duration_col, night_keys, "stage", "sum") / 3600

    ground_truth = sum_stage_hours(
        sleep_segments(records, *sleep_staging.STAGES), "elapsed_seconds"
    ).dropna()
    estimated = sum_stage_hours(
        sleep_staging.stage_unspecified_sleep(masked), "seconds"
    ).loc[ground_truth.index]
    mae = (estimated - ground_truth).abs().values.mean()
    uniform_baseline_mae = (
        ground_truth.sub(ground_truth.mean(axis=1), axis=0).abs().values.mean()
    )
    assert len(ground_truth) > 200
    assert mae < min(0.4, uniform_baseline_mae / 3)


def test_approx_active_subjects_is_within_five_percent_for_100k_subjects(spark):
    # Week w contains subject IDs in [20,000 * w, 20,000 * (w + 2)).
    records = spark.range(160_000).selectExpr(
        "string(id DIV 40000 * 20000 + id % 40000) AS subject_id",
        "'HeartRate' AS type",
        "date_add(DATE '2024-12-02', int(id DIV 40000 * 7)) AS start_date",
        "start_date AS end_date",
    )
    actual = rows(approx_active_subjects(records), "subjects_4_weeks", "subjects_week")
    expected = [(trailing, 40_000) for trailing in (40_000, 60_000, 80_000, 100_000)]
    assert np.allclose(actual, expected, rtol=0.05) and actual != expected
