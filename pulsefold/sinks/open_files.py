"""Partitioned writes that use concurrent output writers to avoid a per-task sort."""

from pyspark.sql import DataFrame

_MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Twenty years of monthly partitions. Beyond that, a task falls back to sorting its remaining rows.
_MAX_CONCURRENT_WRITERS = 240


def write_partitioned(
    df: DataFrame, path: str, partition_col: str, mode: str, **options: str
) -> None:
    """Write `df` to `path` as Parquet, partitioned by `partition_col`.

    By default, Spark buffers all of a task's rows, uncompressed, to sort them by partition. With
    one open writer per partition, a task buffers at most one compressed row group for each.
    """
    conf = df.sparkSession.conf
    original_max_writers = conf.get(_MAX_WRITERS_CONF_KEY)
    conf.set(
        _MAX_WRITERS_CONF_KEY, int(original_max_writers) or _MAX_CONCURRENT_WRITERS
    )
    try:
        df.write.partitionBy(partition_col).options(**options).parquet(path, mode=mode)
    finally:
        conf.set(_MAX_WRITERS_CONF_KEY, original_max_writers)
