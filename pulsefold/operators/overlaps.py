"""Group substantially overlapping time spans without a pairwise comparison.

Two spans are *linked* if their overlap covers at least half of the longer one. Equivalently, with
`middle` defined as start plus end: the longer is at most twice the shorter, and their `middle`
values differ by no more than the shorter's length.

Spans are bucketed into *cells* by `level` (floor of log2 of the length) and `slot` (`middle` in
steps of 2**level). All spans in a cell are linked to each other, so only links between cells need
to be found, and each span queries at most five cells. Each lookup is a 2D dominance query: does
the cell contain a point with both x and y at or below the given limits? A running minimum of y
over the cell, ordered by x, evaluates all queries in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, expr, sequence, struct

from pulsefold.operators.components import connected_components
from pulsefold.storage import materialize

# The (x, y) point indexed per span for each query type. 'peer' targets later slots at the querying
# span's level. The other two target the next level up: 'low' the cell containing the lower bound
# of the search range, and 'high' the cells after it.
_INDEX_POINTS_EXPR = """
    stack(3,
        'peer', middle, middle - length,
        'low', -middle, length,
        'high', middle, length
    ) AS (question, x, y)
"""
# Each span's queries and target cells. The search range is `middle` values from `low` to `high`.
_QUERY_POINTS_EXPR = """
    stack(3,
        'peer', high, middle, level, slot + 1, shiftright(high, level),
        'low', -low, 2 * length, up, shiftright(low, up), shiftright(low, up),
        'high', high, 2 * length, up, shiftright(low, up) + 1, shiftright(high, up)
    ) AS (question, x, y_limit, level, first_slot, last_slot)
"""


def overlap_groups(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add an `overlap_group` ID shared by transitively linked spans with the same key.

    `spans` must be distinct, each with `end_instant` later than `start_instant`.
    """
    cells = materialize(
        spans.withColumn("length", expr("end_instant - start_instant"))
        .withColumn("middle", expr("start_instant + end_instant"))
        .withColumn("level", expr("length(bin(length)) - 1"))
        .withColumn("slot", expr("shiftright(middle, level)"))
    ).withColumn("node", struct(*keys, "level", "slot"))
    components = connected_components(_link_overlapping_cells(cells, keys))
    return cells.join(components, "node", "left").select(
        *spans.columns, coalesce("root", "node").alias("overlap_group")
    )


def _link_overlapping_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    index_points = cells.select(*keys, "level", "slot", expr(_INDEX_POINTS_EXPR))
    query_points = (
        cells.selectExpr("*", "middle - length AS low", "middle + length AS high")
        .withColumn("up", expr("level + 1"))
        .select(*keys, "node", expr(_QUERY_POINTS_EXPR))
        .withColumn("slot", explode(sequence("first_slot", "last_slot")))
    )
    running_window = Window.partitionBy(*keys, "level", "slot", "question").orderBy("x")
    return (
        index_points.unionByName(query_points, allowMissingColumns=True)
        .withColumn("least_y", F.min("y").over(running_window))
        .filter("least_y <= y_limit")
        .select("node", struct(*keys, "level", "slot").alias("neighbour"))
    )
