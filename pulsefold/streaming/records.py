"""Record-level streaming jobs: normalization, deduplication, latest values and monitoring."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pulsefold.plans.daily import add_record_metrics
from pulsefold.plans.day_sums import (
    DAY_KEY,
    aggregate_daily_records,
    record_sums_schema,
)
from pulsefold.plans.metrics import latest_readings
from pulsefold.plans.normalize import (
    HAS_VALID_DATES,
    select_raw_columns,
    normalize_records,
    filter_by_type,
    parse_records,
    timed,
)
from pulsefold.plans.quality import RECORD_DEDUP_KEY, ingest_statistics
from pulsefold.schemas import (
    DATE,
    DOUBLE,
    TIMESTAMP,
    LONG,
    RAW_RECORDS,
    RECORDS,
    STRING,
    SUBJECT,
    struct_of,
)
from pulsefold.settings import DEFAULTS
from pulsefold.sinks.batch_log import BatchLog
from pulsefold.sinks.partitioned import (
    PartitionedTable,
    by_month,
    by_subject,
    by_utc_month,
)
from pulsefold.streaming.job import StreamJob
from pulsefold.vocabulary import ACTIVE_ENERGY, BASAL_ENERGY


class NormalizeRecords(StreamJob):
    """Append normalized rows with valid dates to `records`; quarantine the rest unchanged."""

    inputs = ("raw_records",)

    @cached_property
    def records(self) -> BatchLog:
        return BatchLog(
            self.spark, f"{self.folder}/records", RECORDS, by_month("end_date")
        )

    @cached_property
    def quarantine(self) -> BatchLog:
        by_arrival_month = by_utc_month("unix_seconds(received_at)")
        return BatchLog(
            self.spark, f"{self.folder}/quarantine", RAW_RECORDS, by_arrival_month
        )

    def prepare(self, raw_records: DataFrame) -> DataFrame:
        return raw_records

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_records(batch, self.settings)
        self.records.append(timed(parsed), batch_id)
        invalid_records = select_raw_columns(
            parsed.filter(~expr(HAS_VALID_DATES)), RAW_RECORDS.names
        )
        self.quarantine.append(invalid_records, batch_id)

    def read(self) -> DataFrame:
        return self.records.read()


class DeduplicatedCalories(StreamJob):
    """Maintain daily calorie sums over deduplicated records, however late duplicates arrive.

    Every distinct energy record is stored in `seen`. Duplicates share the same day, so a batch is
    compared only with stored records for the days it contains.
    """

    inputs = ("raw_records",)

    @cached_property
    def seen(self) -> BatchLog:
        schema = struct_of(**dict.fromkeys(RECORD_DEDUP_KEY, STRING), day=DATE)
        return BatchLog(self.spark, f"{self.folder}/seen", schema, by_month("day"))

    @cached_property
    def sums(self) -> PartitionedTable:
        path = f"{self.folder}/day_sums"
        return PartitionedTable(
            self.spark, path, record_sums_schema(DEFAULTS), by_month("end_date")
        )

    def prepare(self, raw_records: DataFrame) -> DataFrame:
        records = timed(parse_records(raw_records, self.settings))
        energy_records = filter_by_type(records, ACTIVE_ENERGY, BASAL_ENERGY)
        return select_raw_columns(
            energy_records.withColumn("day", col("end_date")), self.seen.schema.names
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        energy_records = self.sums.hold(batch, "energy")
        month_filter = self.seen.partitioning.among(
            self.seen.partitioning.of(energy_records)
        )
        seen_records = self.seen.read(f"batch < {batch_id} AND {month_filter}")
        same_day_records = seen_records.join(
            energy_records, ["subject_id", "day"], "left_semi"
        ).select(energy_records.columns)
        self.seen.append(energy_records.subtract(same_day_records), batch_id)
        new_records = normalize_records(self.seen.read_batch(batch_id), self.settings)
        self.sums.accumulate(aggregate_daily_records(new_records), DAY_KEY, batch_id)

    def read(self) -> DataFrame:
        return add_record_metrics(self.sums.read()).selectExpr(
            *DAY_KEY,
            "records",
            "ActiveCaloriesBurned AS active_calories",
            "BasalCaloriesBurned AS basal_calories",
            "ActiveCaloriesBurned + BasalCaloriesBurned AS total_calories",
        )


class LatestReadings(StreamJob):
    """Maintain each subject's latest value of each type; state is one row per subject and type."""

    inputs = ("raw_records",)
    output_mode = "update"

    @cached_property
    def table(self) -> PartitionedTable:
        schema = struct_of(
            SUBJECT,
            type=STRING,
            measured_at=TIMESTAMP,
            value=DOUBLE,
            unit=STRING,
            readings=LONG,
        )
        path = f"{self.folder}/latest_readings"
        partitioning = by_subject(
            self.spark, self.folder, self.settings.subject_buckets
        )
        return PartitionedTable(self.spark, path, schema, partitioning)

    def prepare(self, raw_records: DataFrame) -> DataFrame:
        return latest_readings(parse_records(raw_records, self.settings))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # No batch id: the upsert is idempotent, and Spark needs every batch consumed to save state.
        self.table.upsert(batch, ["subject_id", "type"])

    def read(self) -> DataFrame:
        return self.table.read()


class IngestStatistics(StreamJob):
    """Track volume, invalid dates and lateness by arrival day; state is one row per day."""

    inputs = ("raw_records",)
    output_mode = "update"

    @cached_property
    def table(self) -> PartitionedTable:
        metric_columns = (
            "record_count",
            "untimed_rows",
            "late_rows",
            "max_delay_seconds",
        )
        schema = struct_of(received_date=DATE, **dict.fromkeys(metric_columns, LONG))
        path = f"{self.folder}/ingest_statistics"
        return PartitionedTable(self.spark, path, schema, by_month("received_date"))

    def prepare(self, raw_records: DataFrame) -> DataFrame:
        return ingest_statistics(parse_records(raw_records, self.settings))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, ["received_date"])

    def read(self) -> DataFrame:
        return self.table.read()
