"""Expressions for identifying sleep records and assigning each night to a single date."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when

from pulsefold.vocabulary import SLEEP_PREFIX, SLEEP_STAGES


def is_sleep(raw_value: Column, stages: tuple[str, ...] = SLEEP_STAGES) -> Column:
    """Check whether a record is in one of the sleep `stages`, based on its value, not its type."""
    return raw_value.isNotNull() & raw_value.isin(
        [SLEEP_PREFIX + stage for stage in stages]
    )


def sleep_stage(raw_value: Column) -> Column:
    """Return the sleep stage, or null for non-sleep records."""
    stage_exprs = [
        when(raw_value == SLEEP_PREFIX + stage, stage) for stage in SLEEP_STAGES
    ]
    return coalesce(*stage_exprs)


def shift_sleep_time(timestamp: Column, is_asleep: Column, hours: int) -> Column:
    """Shift local sleep timestamps forward by `hours` so a night falls on one calendar day."""
    return when(is_asleep, timestamp + expr(f"INTERVAL {hours:d} HOURS")).otherwise(
        timestamp
    )
