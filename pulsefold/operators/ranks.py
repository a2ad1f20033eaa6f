"""Distributed ranking within groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, struct

from pulsefold.storage import materialize


def rank_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Rank each distinct non-null value of `column` within its group.

    A window per group would sort the whole group in one task. Instead, rows are counted per value
    and the distinct values are evenly range-partitioned. Each partition is ranked locally, then
    offset by the group's row count in the preceding partitions.

    Returns:
        `keys`, `column`, and the group's row counts: `equal` to the value, `below` it, and in
        `total`. Null keys are grouped like any other key.
    """
    value_counts = (
        df.filter(col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(expr("count(*) AS equal"))
    )
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    partitioned = materialize(
        value_counts.repartitionByRange(*keys, column).select(
            struct(*keys).alias("peers"),
            spark_partition_id().alias("slice"),
            column,
            "equal",
        )
    )

    group_window = Window.partitionBy("peers")
    partition_sizes = partitioned.groupBy("peers", "slice").agg(
        expr("sum(equal) AS size")
    )
    offsets = partition_sizes.select(
        "peers",
        "slice",
        (F.sum("size").over(group_window.orderBy("slice")) - col("size")).alias(
            "offset"
        ),
        F.sum("size").over(group_window).alias("total"),
    )

    running_count = F.sum("equal").over(
        Window.partitionBy("peers", "slice").orderBy(column)
    )
    count_below = col("offset") + running_count - col("equal")
    return partitioned.join(offsets, ["peers", "slice"]).select(
        "peers.*", column, "equal", count_below.alias("below"), "total"
    )
