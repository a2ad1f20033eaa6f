"""Classify workouts into the tracked activity types based on their measurements."""

from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    expr,
    get,
    greatest,
    lit,
    pmod,
    when,
)

from pulsefold import vocabulary
from pulsefold.functions.entries import workout_metadata, workout_statistic
from pulsefold.functions.numbers import parse_number
from pulsefold.functions.text import split_quantity
from pulsefold.functions.times import DAY, HOUR, MINUTE
from pulsefold.operators.columns import with_pushdown_barrier
from pulsefold.plans.normalize import timed
from pulsefold.plans.workouts import ENDED_AT, STARTED_AT
from pulsefold.settings import DEFAULTS
from pulsefold.storage import materialize

CLASSES = ("Other", *vocabulary.TRACKED_ACTIVITIES)

_LABEL_ATTRIBUTE = {"type": "nominal", "vals": CLASSES}
_FEATURES = (
    "minutes",
    "duration",
    "start_hour",
    "try_divide(kilometers, minutes)",
    "try_divide(calories, minutes)",
    "try_divide(elevation_ascended, minutes)",
    "effort",
    "indoor",
    "cycled",
    "swum",
)
# Below the range of atan, so a tree can isolate missing values with one split.
_MISSING_SENTINEL = -2.0
_KILOMETERS_PER_MILE = 1.609344
_KILOJOULES_PER_CALORIE = 4.184


def classify_workout_activity(
    parsed_workouts: DataFrame,
    train_before: date = DEFAULTS.regimen_cutoff,
    seed: int = 0,
) -> DataFrame:
    """Train a random forest on labeled workouts before `train_before` and classify the rest.

    The activity name is never used as a feature. Without training data, all predictions are `Other`.
    """
    activity = col("workout_activity_type")
    classes = lit(list(CLASSES))
    label = when(
        activity != "", greatest(array_position(classes, activity) - 1, lit(0))
    )
    features_df = materialize(
        _with_measurements(timed(parsed_workouts))
        .withColumn("label", label.cast("int"))
        .select(
            "subject_id",
            "start_instant",
            "end_instant",
            # Declare all classes in the metadata, since some may be absent from the training set.
            col("label").alias("label", metadata={"ml_attr": _LABEL_ATTRIBUTE}),
            (col("label").isNotNull() & (col("end_date") < train_before)).alias(
                "is_training"
            ),
            array_to_vector(array(*map(_to_finite_feature, _FEATURES))).alias(
                "features"
            ),
        )
    )

    train_df = features_df.filter("is_training")
    inference_df = features_df.filter("NOT is_training")
    if train_df.isEmpty():
        predictions_df = inference_df.withColumn("prediction", lit(0))
    else:
        classifier = RandomForestClassifier(
            numTrees=16, maxDepth=9, maxBins=64, featureSubsetStrategy="0.6", seed=seed
        )
        predictions_df = classifier.fit(train_df).transform(inference_df)
    return predictions_df.select(
        "subject_id",
        expr(STARTED_AT),
        expr(ENDED_AT),
        get(classes, "label").alias("actual_class"),
        get(classes, expr("int(prediction)")).alias("predicted_class"),
    )


def _with_measurements(parsed_workouts: DataFrame) -> DataFrame:
    statistics = col("statistics")

    def parse_metadata_number(key: str) -> Column:
        return parse_number(
            split_quantity(workout_metadata(col("metadata"), key)["value"])[0]
        )

    def get_unit_factor(struct_col: str, unit: str, factor: float) -> Column:
        return when(col(f"{struct_col}.unit") == unit, factor).otherwise(1.0)

    distance = col("distance_walking_running")
    energy = parse_number(col("energy.sum"))
    measurements = {
        "minutes": expr("end_instant - start_instant") / MINUTE,
        "start_hour": pmod("start_clock", DAY) / HOUR,
        "kilometers": distance
        * get_unit_factor("raw_distance", "mi", _KILOMETERS_PER_MILE),
        "calories": energy / get_unit_factor("energy", "kJ", _KILOJOULES_PER_CALORIE),
        "effort": parse_metadata_number(vocabulary.AVERAGE_METS_KEY),
        "indoor": parse_metadata_number(vocabulary.INDOOR_KEY),
        "cycled": array_contains("statistics.type", vocabulary.CYCLING_STATISTIC),
        "swum": array_contains("statistics.type", vocabulary.SWIMMING_STATISTIC),
    }
    # Parsing everything in one projection would generate a method too large to JIT-compile.
    typed_df = with_pushdown_barrier(
        parsed_workouts, "duration", "distance_walking_running", "elevation_ascended"
    ).withColumn("energy", workout_statistic(statistics, vocabulary.ENERGY_STATISTIC))
    return with_pushdown_barrier(typed_df.withColumns(measurements), *measurements)


def _to_finite_feature(feature: str) -> Column:
    # Tree splits depend only on ordering, which atan preserves while making infinities finite.
    return expr(f"coalesce(atan(double({feature})), {_MISSING_SENTINEL})")
