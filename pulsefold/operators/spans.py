"""Gap-based sessionization of time spans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor


def preaggregate_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: int, sum_columns: Sequence[str]
) -> DataFrame:
    """Merge spans that start in the same time bucket of `max_gap` seconds.

    These always belong to the same session, so a map-side aggregation can merge them before any
    shuffle. The row count per key is then bounded by the time range, regardless of span count.
    """
    bucket = floor(col("start_instant") / max_gap)
    return _aggregate_sessions(spans.withColumn("session", bucket), keys, sum_columns)


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: int, sum_columns: Sequence[str]
) -> DataFrame:
    """Merge each key's spans into sessions, allowing gaps of at most `max_gap` seconds.

    Spans and sessions both run from `start_instant` to `end_instant`, and `sum_columns` are summed
    per session. The output can therefore be merged again with late-arriving spans.
    """
    start_window = Window.partitionBy(*keys).orderBy("start_instant")
    max_previous_end = F.max("end_instant").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("start_instant") - max_previous_end > max_gap
    sessionized = (
        preaggregate_spans(spans, keys, max_gap, sum_columns)
        .withColumn("opens", is_new_session)
        .withColumn("session", count_if("opens").over(start_window))
    )
    return _aggregate_sessions(sessionized, keys, sum_columns)


def _aggregate_sessions(
    spans: DataFrame, keys: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    return (
        spans.groupBy(*keys, "session")
        .agg(
            expr("min(start_instant) AS start_instant"),
            expr("max(end_instant) AS end_instant"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .drop("session")
    )
