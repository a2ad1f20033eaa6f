"""Partition overwrites that leave the existing data intact if the write fails."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from pulsefold.sinks.open_files import write_partitioned
from pulsefold.storage import Folder


def replace_partitions(
    df: DataFrame, path: str, partition_col: str, partitions: Iterable[str]
) -> None:
    """Overwrite `partitions` of the table at `path` with the corresponding rows of `df`.

    Spark's dynamic overwrite writes to a staging directory and commits only after every task has
    succeeded. It skips partitions that receive no rows, so those are truncated afterwards.
    """
    table_dir = Folder(df.sparkSession, path)
    previous_files = {
        name: table_dir.entries(name)
        for name in (f"{partition_col}={part}" for part in partitions)
    }
    write_partitioned(
        df, path, partition_col, "overwrite", partitionOverwriteMode="dynamic"
    )
    for name, files in previous_files.items():
        if table_dir.entries(name) == files:
            df.drop(partition_col).limit(0).write.parquet(
                f"{path}/{name}", mode="overwrite"
            )
