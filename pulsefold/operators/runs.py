"""Find runs of consecutive integers (gaps and islands), such as days or snapshot numbers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F


def consecutive_runs(
    df: DataFrame, keys: Sequence[str], position: Column
) -> GroupedData:
    """Group each key's rows into maximal runs in which `position` increases by exactly one.

    Positions must be unique within a key. The result is grouped by `keys` and a `run` column.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(position))
    return df.withColumn("run", position - row_number).groupBy(*keys, "run")
