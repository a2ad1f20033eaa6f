"""Join rows to their group aggregates when the join key may be heavily skewed."""

from pyspark.sql import DataFrame

from pulsefold.operators.columns import with_pushdown_barrier


def join_skewed_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on `key`, allowing Spark to split a hot key across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle. It would normally
    reuse the aggregate's partitioning, so a barrier makes the key of `agg_df` a new attribute.
    """
    return df.join(with_pushdown_barrier(agg_df, key), key, how)
