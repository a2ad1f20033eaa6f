"""Impute sleep stages for nights that a device recorded only as unspecified sleep.

Sleep is cyclical, with deep sleep concentrated early in the night and REM late. Each night is split
into equal slots, and per-slot stage probabilities are estimated from recordings with all three
stages. Deep and REM sleep then fill their most likely slots until each has its share of the night.
"""

from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, least, pmod, struct

from pulsefold.functions.numbers import seconds_to_hours
from pulsefold.functions.times import DAY, HOUR
from pulsefold.plans.daily import add_row_totals
from pulsefold.plans.day_sums import DAY_KEY
from pulsefold.plans.sleep import sleep_segments
from pulsefold.settings import SLEEP_COLUMNS
from pulsefold.storage import materialize
from pulsefold.vocabulary import CORE, DEEP, REM, UNSPECIFIED

SLOTS = 20
STAGES = (CORE, DEEP, REM)

# Typical adult stage proportions, used as a prior that matters only when staged data is scarce.
_TYPICAL_SHARES = (0.57, 0.18, 0.25)
# Sleep starting between these hours is staged separately, so naps do not extend the night's bounds.
_NAP_HOURS = (12, 19)


def stage_unspecified_sleep(
    parsed_records: DataFrame, prior_seconds: float = HOUR
) -> DataFrame:
    """Split the sleep of nights with no staged segments into core, deep and REM segments.

    The imputed segments cover each distinct unspecified segment exactly, in whole seconds. They
    reflect a typical night and do not capture night-to-night variation.

    Args:
        prior_seconds: Weight of the prior stage proportions, in seconds of observed sleep per slot.
    """
    segments = materialize(_segments_with_night_bounds(parsed_records))
    smoothed_seconds = _seconds_per_slot(segments) + prior_seconds * np.array(
        _TYPICAL_SHARES
    )
    phases_sql = ", ".join(
        f"('{stage}' AS stage, {start}D AS start, {stop}D AS stop)"
        for stage, start, stop in typical_night(smoothed_seconds)
    )
    return (
        segments.filter("unstaged_night")
        .selectExpr("* EXCEPT (stage)", f"inline(array({phases_sql}))")
        .selectExpr(
            "recording.*",
            "stage",
            "greatest(start_instant, bedtime + floor(length * start + 0.5)) AS start",
            "least(end_instant, bedtime + floor(length * stop + 0.5)) AS stop",
        )
        .filter("stop > start")
        .selectExpr(
            *DAY_KEY,
            "source_name",
            "stage",
            "timestamp_seconds(start) AS started_at",
            "timestamp_seconds(stop) AS ended_at",
            "stop - start AS seconds",
        )
    )


def typical_night(seconds: np.ndarray) -> list[tuple[str, float, float]]:
    """Convert seconds per slot and stage to `(stage, start, stop)` phases in fractions of a night."""
    probabilities = seconds / seconds.sum(axis=1, keepdims=True)
    # Initialize every slot as core sleep, then greedily reallocate time to deep and REM.
    allocation = np.tile([1.0, 0.0, 0.0], (SLOTS, 1))
    for stage in (1, 2):
        remaining = SLOTS * seconds[:, stage].sum() / seconds.sum()
        for slot in np.argsort(
            probabilities[:, 0] - probabilities[:, stage], kind="stable"
        ):
            allocation[slot, stage] = min(remaining, allocation[slot, 0])
            allocation[slot, 0] -= allocation[slot, stage]
            remaining -= allocation[slot, stage]
    spans = [
        (stage, share)
        for slot in allocation
        for stage, share in zip(STAGES, slot)
        if share > 0
    ]
    phases, start = [], 0.0
    for stage, group in groupby(spans, key=lambda span: span[0]):
        stop = start + float(sum(share for _, share in group)) / SLOTS
        phases.append((stage, start, stop))
        start = stop
    return phases


def estimated_sleep_totals(segments: DataFrame) -> DataFrame:
    """Aggregate `stage_unspecified_sleep` output into the daily table's four sleep columns."""
    stage_hours = [
        seconds_to_hours(expr(f"sum(if(stage = '{stage}', seconds, 0))")).alias(name)
        for stage, name in zip(STAGES, SLEEP_COLUMNS)
    ]
    return add_row_totals(
        segments.groupBy(*DAY_KEY).agg(*stage_hours), ["TotalSleepHours"]
    )


def _segments_with_night_bounds(parsed_records: DataFrame) -> DataFrame:
    """Deduplicate sleep segments and add the `bedtime` and `length` of each device's night."""
    start_hour = pmod("start_clock", DAY) / HOUR
    is_nap = start_hour.between(*_NAP_HOURS).alias("is_nap")
    segments = (
        sleep_segments(parsed_records, *STAGES, UNSPECIFIED)
        .withColumn("recording", struct(*DAY_KEY, "source_name", is_nap))
        .select("recording", "stage", "start_instant", "end_instant")
        .distinct()
    )
    night_window = Window.partitionBy(*(f"recording.{name}" for name in DAY_KEY))
    recordings = (
        segments.groupBy("recording")
        .agg(
            expr("min(start_instant) AS bedtime"),
            expr("max(end_instant) - min(start_instant) AS length"),
            *(count_if(col("stage") == stage).alias(stage) for stage in STAGES),
        )
        .withColumn("complete", least(*STAGES) > 0)
        .withColumn("unstaged_night", F.max(greatest(*STAGES)).over(night_window) == 0)
    )
    return segments.join(recordings.drop(*STAGES), "recording")


def _seconds_per_slot(segments: DataFrame) -> np.ndarray:
    """Sum the seconds per slot and stage across recordings that contain all three stages."""
    slots_sql = f"""
        explode(sequence(
            (start_instant - bedtime) * {SLOTS} DIV length,
            ((end_instant - bedtime) * {SLOTS} - 1) DIV length
        )) AS slot
    """
    overlap_sql = f"""
        least(end_instant - bedtime, (slot + 1) * length / {SLOTS})
        - greatest(start_instant - bedtime, slot * length / {SLOTS})
    """
    totals = [
        expr(f"round(sum(if(stage = '{stage}', {overlap_sql}, 0)), 2)")
        for stage in STAGES
    ]
    totals_df = (
        segments.filter("complete")
        .selectExpr("*", slots_sql)
        .groupBy("slot")
        .agg(*totals)
    )
    seconds = np.zeros((SLOTS, len(STAGES)))
    for slot, *stage_seconds in totals_df.collect():
        seconds[slot] = stage_seconds
    return seconds
