"""Cluster subjects by their distribution of workout activity types."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from pulsefold.plans.normalize import timed
from pulsefold.storage import materialize
from pulsefold.vocabulary import CORE_TRAINING, HIIT, RUNNING, STRENGTH

_SHARES = {
    "strength_share": STRENGTH,
    "running_share": RUNNING,
    "hiit_share": HIIT,
    "core_share": CORE_TRAINING,
}


def activity_shares(workouts: DataFrame) -> DataFrame:
    """Count each subject's positive-duration workouts and compute each tracked activity's share."""
    total = count("*")
    counts = {
        name: count_if(col("workout_activity_type") == activity)
        for name, activity in _SHARES.items()
    }
    counts["other_share"] = total - sum(counts.values())
    return (
        timed(workouts)
        .filter("duration > 0")
        .groupBy("subject_id")
        .agg(
            total.alias("workouts"),
            *((n / total).alias(name) for name, n in counts.items())
        )
    )


def cluster_subjects(
    workouts: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return `activity_shares` with a `cluster_id` assigned by k-means.

    K-means can converge to a poor local optimum, so the best of `num_runs` seeded fits is used.
    """
    features = array_to_vector(array(*_SHARES, "other_share"))
    features_df = materialize(
        activity_shares(workouts).withColumn("features", features)
    )
    if features_df.isEmpty():
        return features_df.withColumn("cluster_id", lit(0)).drop("features")

    kmeans = KMeans(
        k=num_clusters, initSteps=num_clusters, maxIter=100, predictionCol="cluster_id"
    )
    best_model = min(
        (kmeans.setSeed(seed).fit(features_df) for seed in range(num_runs)),
        key=_model_sort_key,
    )
    return best_model.transform(features_df).drop("features")


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
    return -non_empty_clusters, model.summary.trainingCost
