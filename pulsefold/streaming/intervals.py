"""Streaming jobs for time spans whose data may arrive out of order: sleep sessions and workouts."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pulsefold.operators.range_totals import combined_totals, aggregate_over_spans
from pulsefold.operators.spans import preaggregate_spans, merge_spans
from pulsefold.plans.heart_rate import (
    format_heart_rate_report,
    build_heart_rate_tiles,
    get_workout_spans,
)
from pulsefold.plans.normalize import parse_records, parse_workouts
from pulsefold.plans.sleep import (
    SESSION_SUM_COLUMNS,
    SESSION_GAP,
    format_session_report,
    build_session_spans,
)
from pulsefold.plans.workouts import WORKOUT_KEY
from pulsefold.schemas import DOUBLE, INT, LONG, STRING, SUBJECT, struct_of
from pulsefold.sinks.batch_log import BatchLog
from pulsefold.sinks.partitioned import PartitionedTable, by_utc_month
from pulsefold.sources.exports import scan_records, scan_workouts
from pulsefold.streaming.job import StreamJob, union_streams

_SUBJECT_KEY = ["subject_id"]
_SPAN_SCHEMA = struct_of(start_instant=LONG, end_instant=LONG)
_TOTALS_SCHEMA = struct_of(readings=LONG, total=DOUBLE, least=DOUBLE, greatest=DOUBLE)


class SleepSessions(StreamJob):
    """Incrementally maintain the table of sleep sessions (nights and naps).

    Stored sessions and new segments are merged with the same logic that merges segments, so a late
    segment can extend a session at either end or combine several sessions.
    """

    inputs = ("raw_records",)

    @cached_property
    def sessions(self) -> PartitionedTable:
        schema = struct_of(
            SUBJECT, _SPAN_SCHEMA, **dict.fromkeys(SESSION_SUM_COLUMNS, LONG)
        )
        path = f"{self.folder}/sessions"
        return PartitionedTable(self.spark, path, schema, by_utc_month("end_instant"))

    def prepare(self, raw_records: DataFrame) -> DataFrame:
        return build_session_spans(parse_records(raw_records, self.settings))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self.sessions.begin(batch_id):
            return
        merge_args = _SUBJECT_KEY, SESSION_GAP, SESSION_SUM_COLUMNS
        spans = self.sessions.hold(preaggregate_spans(batch, *merge_args), "spans")
        self.sessions.rewrite(
            self._months_to_rewrite(spans),
            lambda sessions: merge_spans(sessions.unionByName(spans), *merge_args),
            batch_id,
        )

    def read(self) -> DataFrame:
        return format_session_report(self.sessions.read())

    def _months_to_rewrite(self, spans: DataFrame) -> list[int]:
        """Return the end months of the new spans and of stored sessions they may merge with."""
        subject_bounds = spans.groupBy("subject_id").agg(
            (F.min("start_instant") - SESSION_GAP).alias("earliest"),
            (F.max("end_instant") + SESSION_GAP).alias("latest"),
        )
        months = by_utc_month("earliest").of(subject_bounds)
        if not months:
            return []
        candidate_sessions = (
            self.sessions.read(f"month >= {months[0]}")
            .join(subject_bounds, "subject_id")
            .filter("end_instant >= earliest AND start_instant <= latest")
        )
        end_times = candidate_sessions.select("end_instant").union(
            spans.select("end_instant")
        )
        return self.sessions.partitioning.of(end_times)


class WorkoutHeartRate(StreamJob):
    """Join workouts with heart-rate readings, regardless of arrival order or delay.

    Readings are stored as totals per tile, and workouts with their running totals. Each pair is
    counted exactly once: new workouts join all tiles, and existing workouts join only new tiles.
    """

    inputs = ("raw_records", "raw_workouts")

    @cached_property
    def tiles(self) -> BatchLog:
        schema = struct_of(SUBJECT, _TOTALS_SCHEMA, width=INT, tile_start=LONG)
        return BatchLog(
            self.spark, f"{self.folder}/tiles", schema, by_utc_month("tile_start")
        )

    @cached_property
    def matches(self) -> PartitionedTable:
        schema = struct_of(
            SUBJECT,
            struct_of(workout_activity_type=STRING),
            _SPAN_SCHEMA,
            _TOTALS_SCHEMA,
        )
        path = f"{self.folder}/matches"
        return PartitionedTable(self.spark, path, schema, by_utc_month("end_instant"))

    def prepare(self, raw_records: DataFrame, raw_workouts: DataFrame) -> DataFrame:
        return union_streams(raw_records, raw_workouts)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self.matches.begin(batch_id):
            return
        records = parse_records(scan_records(batch), self.settings)
        self.tiles.append(build_heart_rate_tiles(records), batch_id)
        new_tiles = self.tiles.read_batch(batch_id)

        spans = self.matches.hold(
            get_workout_spans(parse_workouts(scan_workouts(batch))), "spans"
        )
        start_times = spans.selectExpr(
            "least(start_instant, end_instant) AS tile_start"
        )
        months = self.tiles.partitioning.of(
            start_times.union(new_tiles.select("tile_start"))
        )
        if not months:
            return
        existing_workouts = self.matches.read(f"month >= {months[0]}").select(
            *WORKOUT_KEY
        )
        candidate_tiles = self.tiles.read(_build_month_filter(spans)).join(
            spans, _SUBJECT_KEY, "left_semi"
        )
        new_totals = aggregate_over_spans(
            spans.subtract(existing_workouts), candidate_tiles, _SUBJECT_KEY
        )
        incremental_totals = aggregate_over_spans(
            existing_workouts, new_tiles, _SUBJECT_KEY
        ).filter("readings > 0")
        self.matches.merge(
            new_totals.unionByName(incremental_totals), _merge_totals, batch_id
        )

    def read(self) -> DataFrame:
        return format_heart_rate_report(self.matches.read().filter("readings > 0"))


def _build_month_filter(spans: DataFrame) -> str:
    """Build a partition filter for the months that overlap any span."""
    start_month, end_month = (
        by_utc_month(f"{side}_instant").expression for side in ("start", "end")
    )
    month_ranges = (
        spans.groupBy(expr(start_month)).agg(F.max(expr(end_month))).collect()
    )
    return (
        " OR ".join(f"month BETWEEN {start} AND {end}" for start, end in month_ranges)
        or "false"
    )


def _merge_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    return stored.unionByName(new).groupBy(*WORKOUT_KEY).agg(*combined_totals())
