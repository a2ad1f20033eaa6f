"""Exact quantiles. For n sorted values, quantile q is at zero-based position q * (n - 1), with
linear interpolation between adjacent values. Nulls are ignored.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, when

from pulsefold.operators.ranks import rank_values

FIVE_NUMBERS = {"Min": 0.0, "Q1": 0.25, "Median": 0.5, "Q3": 0.75, "Max": 1.0}


def five_number_summary(
    df: DataFrame, keys: Sequence[str], column: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the five-number summary for groups with a bounded number of distinct values.

    Spark's `percentile` holds one counter per distinct value in a group. That suits low-cardinality
    data, such as a subject's days or hours rounded to tenths; otherwise use
    `large_group_quantiles`. An all-null group still produces a row.

    Returns:
        `keys`, the aggregates in `extra_aggs`, and Min, Q1, Median, Q3 and Max.
    """
    fractions = ", ".join(map(str, FIVE_NUMBERS.values()))
    # Interpolating nearly equal values can be off in the last bit; sort to keep results monotonic.
    percentiles = expr(f"sort_array(percentile(`{column}`, array({fractions}))) AS box")
    stat_exprs = [f"box[{index}] AS {name}" for index, name in enumerate(FIVE_NUMBERS)]
    return (
        df.groupBy(*keys)
        .agg(*extra_aggs, percentiles)
        .selectExpr("*", *stat_exprs)
        .drop("box")
    )


def large_group_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles without requiring a whole group to fit in one task.

    Returns:
        `keys`, the `readings` count and one column per entry in `quantiles`, for each group with
        at least one non-null value.
    """

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(when(col("below") <= rank, col(column)))

    def interpolate_quantile(fraction: float) -> Column:
        position = (col("total") - 1) * fraction
        lower = get_value_at_rank(floor(position))
        upper = get_value_at_rank(ceil(position))
        return lower + (upper - lower) * F.max(position % 1)

    return (
        rank_values(df, keys, column)
        .groupBy(*keys)
        .agg(
            F.max("total").alias("readings"),
            *(
                interpolate_quantile(fraction).alias(name)
                for name, fraction in quantiles.items()
            ),
        )
    )
