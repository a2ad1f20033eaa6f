"""Incremental daily table that merges new and late-arriving rows without rereading past input."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, when
from pyspark.sql.types import DoubleType

from pulsefold.operators.columns import filter_from_date
from pulsefold.plans.daily import (
    build_daily_summary,
    add_record_metrics,
    compute_workout_metrics,
)
from pulsefold.plans.day_sums import (
    DAY_KEY,
    merge_daily_sums,
    day_sums_schema,
    aggregate_daily_records,
    aggregate_daily_workouts,
)
from pulsefold.plans.normalize import normalize_records, normalize_workouts
from pulsefold.schemas import DATE, LONG, SUBJECT, health_record_schema, struct_of
from pulsefold.settings import DEFAULTS, Settings
from pulsefold.sinks.partitioned import (
    PartitionedTable,
    by_month_and_subject,
    by_subject,
)

_ROW_KEY = ["subject_id", "EndDate"]
# Subject-month key, with each month represented by its first day.
_MONTH = ("subject_id", "trunc(end_date, 'month') AS end_date")


class DailyStore:
    """Three tables in `folder`. A batch reads and rewrites only affected and adjacent partitions.

    `day_sums` stores unrounded sums of all ingested rows, including days that have only workouts
    so far. `health_record` is the derived daily table and tracks which batch inserted and last
    updated each row. Both are partitioned by month and subject bucket. `months` is a small index
    of the months with data for each subject, used to find the previous and next day across gaps
    of any length. All batches must use the same settings.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        self.settings = settings
        self._schema = health_record_schema(settings)
        subject_partitioning = by_subject(spark, folder, settings.buckets_per_month)
        self.sums = PartitionedTable(
            spark,
            f"{folder}/day_sums",
            day_sums_schema(settings),
            by_month_and_subject("end_date", subject_partitioning),
        )
        self.days = PartitionedTable(
            spark,
            f"{folder}/health_record",
            struct_of(self._schema, inserted_in_batch=LONG, changed_in_batch=LONG),
            by_month_and_subject("EndDate", subject_partitioning),
        )
        self.months = PartitionedTable(
            spark,
            f"{folder}/months",
            struct_of(SUBJECT, end_date=DATE),
            subject_partitioning,
        )

    def merge(
        self, raw_records: DataFrame, raw_workouts: DataFrame, batch_id: int
    ) -> None:
        """Merge a batch of rows with any dates. Replaying a merged `batch_id` is a no-op."""
        if not self.days.begin(batch_id):
            return
        record_sums = aggregate_daily_records(
            normalize_records(raw_records, self.settings), self.settings
        )
        workout_sums = aggregate_daily_workouts(
            normalize_workouts(raw_workouts, self.settings), self.settings
        )
        batch_sums = self.sums.hold(
            record_sums.unionByName(workout_sums, allowMissingColumns=True), "amounts"
        )
        if affected_partitions := self.sums.partitioning.of(batch_sums):
            self.sums.rewrite(
                affected_partitions,
                lambda sums: merge_daily_sums(sums.unionByName(batch_sums)),
                batch_id,
            )
            revised = self._revised_days(batch_sums, self._months_around(batch_sums))
            self.days.merge(revised, partial(_upsert_days, batch_id=batch_id), batch_id)

    def read(self) -> DataFrame:
        """Read the daily table."""
        return self.days.read().select(*self._schema.names)

    def read_with_changes(self, batch_id: int) -> DataFrame:
        """Read the daily table with each row's `change_type` for the latest batch, `batch_id`."""
        change_type = (
            when(col("inserted_in_batch") == batch_id, "inserted")
            .when(col("changed_in_batch") == batch_id, "updated")
            .otherwise("unchanged")
        )
        return self.days.read().select(
            *self._schema.names, change_type.alias("change_type")
        )

    def _months_around(self, batch_sums: DataFrame) -> DataFrame:
        """Index the batch's months and return them with each subject's adjacent indexed months."""
        self.months.begin(None)
        bucket_filter = self.months.partitioning.among(
            self.months.partitioning.of(batch_sums)
        )
        new_months = (
            self._observed(batch_sums)
            .selectExpr(*_MONTH)
            .subtract(self.months.read(bucket_filter))
        )
        self.months.merge(new_months, DataFrame.unionByName)

        affected_months = batch_sums.selectExpr(*_MONTH, "true AS touched").distinct()
        adjacent_window = (
            Window.partitionBy("subject_id").orderBy("end_date").rowsBetween(-1, 1)
        )
        months = self.months.read(bucket_filter).join(
            affected_months, list(DAY_KEY), "left"
        )
        return months.withColumn("near", F.max("touched").over(adjacent_window)).filter(
            "near"
        )

    def _revised_days(self, batch_sums: DataFrame, months: DataFrame) -> DataFrame:
        """Recompute rows for affected days and for days whose next night falls on one of them."""
        partitioning = self.sums.partitioning
        settings = self.settings
        affected_days = batch_sums.selectExpr(*DAY_KEY, "true AS touched").distinct()
        is_next_affected = lead("touched").over(
            Window.partitionBy("subject_id").orderBy("end_date")
        )
        sums = (
            self._observed(self.sums.read(partitioning.among(partitioning.of(months))))
            .join(affected_days, "subject_id", "left_semi")
            .join(affected_days, list(DAY_KEY), "left")
            .withColumn("revised", coalesce("touched", is_next_affected))
        )
        metrics = compute_workout_metrics(add_record_metrics(sums, settings), settings)
        return (
            build_daily_summary(metrics, settings, "revised")
            .filter("revised")
            .drop("revised")
        )

    def _observed(self, sums: DataFrame) -> DataFrame:
        return filter_from_date(
            sums.filter("records > 0"), "end_date", self.settings.min_date
        )


def _upsert_days(stored: DataFrame, revised: DataFrame, batch_id: int) -> DataFrame:
    row_struct = f"struct({', '.join(f'`{name}`' for name in revised.columns)})"
    is_unchanged = " AND ".join(
        (
            f"round(old.`{field.name}`, 6) <=> round(new.`{field.name}`, 6)"
            if isinstance(field.dataType, DoubleType)
            else f"old.`{field.name}` <=> new.`{field.name}`"
        )
        for field in revised.schema
    )
    return (
        stored.selectExpr(
            *_ROW_KEY, f"{row_struct} AS old", "inserted_in_batch", "changed_in_batch"
        )
        .join(revised.selectExpr(*_ROW_KEY, f"{row_struct} AS new"), _ROW_KEY, "full")
        .selectExpr(
            "coalesce(new, old) AS day",
            f"coalesce(inserted_in_batch, {batch_id:d}) AS inserted_in_batch",
            f"if(new IS NULL OR {is_unchanged}, changed_in_batch, {batch_id:d}) AS changed_in_batch",
        )
        .select("day.*", "inserted_in_batch", "changed_in_batch")
    )
