"""Split long jobs into balanced, checkpointed steps that survive executor loss and free up disk."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, GroupedData, SparkSession

from pulsefold.storage import make_unique_path, store

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Checkpoint `rows` by writing them to shared storage and reading them back.

    Spark deletes the step's shuffle files as soon as the write completes instead of waiting for
    garbage collection. A job's peak disk usage is then that of its largest step, not the total.
    """
    return stage_at(rows, make_unique_path(rows.sparkSession, purpose))


def stage_at(rows: DataFrame, path: str) -> DataFrame:
    """Checkpoint `rows` at the given path. See `stage`."""
    spark = rows.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return store(rows, path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory in shared storage and delete it on exit."""
    temp_dir = make_unique_path(spark, purpose)
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(temp_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    try:
        yield temp_dir
    finally:
        fs.delete(path, True)


def in_turn(rows: DataFrame, column: str, count: int) -> GroupedData:
    """Group by `column`, assigning groups to partitions round-robin.

    `column` holds the integer index of `count` equally sized groups. With so few groups, hash
    partitioning would put several in some partitions and leave others empty.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionById(min(shuffle_partitions, count), column).groupBy(column)
