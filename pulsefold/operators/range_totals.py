"""Aggregate readings over time spans without joining every reading to every span.

Readings are pre-aggregated into one-second and one-hour *tiles*. Any span decomposes into whole
hours plus single seconds at either end. Tiles are bucketed into *blocks* (second tiles by hour,
hour tiles by week), and spans are equi-joined to tiles on the block. Each span therefore joins at
most two hours of second tiles, regardless of reading density, and a hot key's readings are spread
across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from pulsefold.functions.times import DAY, HOUR
from pulsefold.operators.bloom import might_match

_BLOCK_WIDTH = f"if(width = 1, {HOUR}, {7 * DAY})"


def combined_totals() -> list[Column]:
    """Return aggregates that merge partial `readings`, `total`, `least` and `greatest` values."""
    return [
        expr("coalesce(sum(readings), 0) AS readings"),
        expr("sum(total) AS total"),
        expr("min(least) AS least"),
        expr("max(greatest) AS greatest"),
    ]


def tile_readings(
    readings: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Pre-aggregate each key's readings into one-second and one-hour tiles.

    If `spans` is given, a Bloom filter prunes readings that no span needs. The rest are shuffled
    once, by block, and both this aggregation and `aggregate_over_spans` reuse that partitioning.
    """
    tiled = readings.selectExpr(
        *keys, time_col, value_col, f"explode(array(1, {HOUR})) AS width"
    )
    tiled = tiled.withColumn("tile_start", expr(_floor(f"`{time_col}`", "width")))
    group_keys = [*keys, "width"]
    if spans is not None:
        group_keys.append("block")
        reading_blocks = _with_block(tiled).withColumn(
            "parts", _block_bitmask("tile_start", "tile_start")
        )
        span_blocks = _explode_span_blocks(spans).withColumn(
            "parts", _block_bitmask("start_instant", "end_instant")
        )
        tiled = might_match(
            reading_blocks, span_blocks, group_keys, "parts"
        ).repartition(*group_keys)
    return tiled.groupBy(*group_keys, "tile_start").agg(
        count(value_col).alias("readings"),
        F.sum(value_col).alias("total"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("greatest"),
    )


def aggregate_over_spans(
    spans: DataFrame, tiles: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate the readings between each span's `start_instant` and `end_instant`, inclusive.

    Args:
        spans: The time spans to aggregate over. Identical rows are deduplicated.
        tiles: The output of one or more `tile_readings` calls.
        keys: The join keys between spans and readings.

    Returns:
        The columns of `spans` plus `readings`, `total`, `least` and `greatest`.
    """
    join_keys = [*keys, "width", "block"]
    key_conditions = [f"span.`{name}` = tile.`{name}`" for name in join_keys]
    join_condition = expr(
        " AND ".join([*key_conditions, _covers("tile_start", "tile.width")])
    )
    tiles = tiles if "block" in tiles.columns else _with_block(tiles)
    return (
        _explode_span_blocks(spans)
        .repartition(*join_keys)
        .distinct()
        .alias("span")
        .join(tiles.alias("tile"), join_condition, "left")
        .groupBy(*(f"span.`{name}`" for name in spans.columns))
        .agg(*combined_totals())
    )


def _explode_span_blocks(spans: DataFrame) -> DataFrame:
    """Explode each span to one row per required `width` and `block`, or nulls if it has none."""

    def build_block_range(
        condition: str, width: int, first_block: str, last_block: str
    ) -> str:
        block_range = f"({width} AS width, {first_block} AS first_block, {last_block} AS last_block)"
        return f"if({condition}, {block_range}, NULL)"

    bounds = ("start_instant", "end_instant")
    has_whole_hour = _covers(_floor(f"start_instant + {HOUR - 1}", HOUR), HOUR)
    block_ranges = [
        build_block_range(
            has_whole_hour, HOUR, *(_floor(bound, 7 * DAY) for bound in bounds)
        )
    ]
    for hour in (_floor(bound, HOUR) for bound in bounds):
        block_ranges.append(
            build_block_range(f"NOT {_covers(hour, HOUR)}", 1, hour, hour)
        )
    ranges_expr = (
        f"inline_outer(array_distinct(array_compact(array({', '.join(block_ranges)}))))"
    )
    blocks_expr = (
        f"explode_outer(sequence(first_block, last_block, {_BLOCK_WIDTH})) AS block"
    )
    return spans.selectExpr("*", ranges_expr).selectExpr("*", blocks_expr)


def _with_block(tiles: DataFrame) -> DataFrame:
    return tiles.withColumn("block", expr(_floor("tile_start", _BLOCK_WIDTH)))


def _block_bitmask(start: str, end: str) -> Column:
    """Return a bitmask with one bit set per sixtieth of the block that overlaps `[start, end]`."""
    low_bit, high_bit = (
        f"int(least(greatest(({instant} - block) * 60 DIV {_BLOCK_WIDTH}, 0), 59))"
        for instant in (start, end)
    )
    return expr(f"(shiftleft(2L, {high_bit}) - 1) & -shiftleft(1L, {low_bit})")


def _floor(instant: str, width: int | str) -> str:
    return f"{instant} - pmod({instant}, {width})"


def _covers(start: str, width: int | str) -> str:
    return f"(start_instant <= {start} AND {start} + {width} - 1 <= end_instant)"
