"""Detect change points in each subject's strength-training regimen using binary segmentation."""

import sys
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def regimen_change_points(
    daily: DataFrame, min_days: int = 4, max_cost_ratio: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Split each subject's strength-training days into segments with stable daily minutes.

    A subject's series has one value per training day, so its length is bounded by the date range
    and it can be segmented within a single row. See `assign_segment_ids` for the split criterion.
    """

    @arrow_udf("array<int>")
    def segment_series(batch: pa.Array) -> pa.Array:
        segment_ids = [
            assign_segment_ids(s, min_days, max_cost_ratio) for s in batch.to_pylist()
        ]
        return pa.array(segment_ids, pa.list_(pa.int32()))

    series = "sort_array(collect_list(struct(EndDate, StrengthTrainingMinutes AS minutes))) AS day"
    return (
        daily.filter("StrengthTrainingMinutes > 0")
        .groupBy("subject_id")
        .agg(expr(series))
        .withColumn("regimen_number", segment_series("day.minutes"))
        .selectExpr("subject_id", "inline_outer(arrays_zip(day, regimen_number))")
        .groupBy("subject_id", "regimen_number")
        .agg(
            expr("min(day.EndDate) AS first_date"),
            expr("max(day.EndDate) AS last_date"),
            expr("count(*) AS days"),
            expr("avg(day.minutes) AS mean_minutes"),
        )
    )


def assign_segment_ids(
    values: Sequence[int], min_length: int, max_cost_ratio: Fraction
) -> list[int]:
    """Assign a 1-based segment id to each value using binary segmentation.

    A segment's cost is the sum of squared deviations from its mean. The best split minimizes the
    total cost of two parts of at least `min_length` values each, with ties going to the earliest.
    It is accepted only if that total is less than `max_cost_ratio` times the unsplit cost. Both
    parts are then split recursively. Costs use exact arithmetic.
    """
    prefix_sums = [0, *accumulate(values)]
    prefix_squares = [0, *accumulate(value * value for value in values)]

    def cost(start: int, stop: int) -> Fraction:
        total = prefix_sums[stop] - prefix_sums[start]
        return (
            prefix_squares[stop]
            - prefix_squares[start]
            - Fraction(total * total, stop - start)
        )

    def find_best_split(start: int, stop: int) -> int | None:
        # The lowest-cost split maximizes left^2 / left length + right^2 / right length. Comparing
        # by integer cross-multiplication is as exact as using fractions, and many times faster.
        best_split = None
        best_numerator = -1
        best_denominator = 1
        for split in range(start + min_length, stop - min_length + 1):
            left = prefix_sums[split] - prefix_sums[start]
            right = prefix_sums[stop] - prefix_sums[split]
            numerator = left * left * (stop - split) + right * right * (split - start)
            denominator = (split - start) * (stop - split)
            if numerator * best_denominator > best_numerator * denominator:
                best_split = split
                best_numerator = numerator
                best_denominator = denominator
        return best_split

    segment_ids, stack = [], [(0, len(values))]
    while stack:
        start, stop = stack.pop()
        split = find_best_split(start, stop)
        if split and cost(start, split) + cost(split, stop) < max_cost_ratio * cost(
            start, stop
        ):
            stack += [(split, stop), (start, split)]
        else:
            segment_ids += [segment_ids[-1] + 1 if segment_ids else 1] * (stop - start)
    return segment_ids
