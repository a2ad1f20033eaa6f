"""Normalized records partitioned by month, so months can be backfilled or compacted separately."""

import math
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, trunc

from pulsefold.concurrency import run_side_by_side
from pulsefold.functions.sums import exact_sum
from pulsefold.operators.ordering import range_partition_and_sort
from pulsefold.plans.normalize import normalize_records, get_max_date_shift, timed
from pulsefold.schemas import DATE, RECORDS, struct_of
from pulsefold.settings import DEFAULTS, Settings
from pulsefold.sinks.journal import Journal
from pulsefold.sinks.open_files import write_partitioned
from pulsefold.sinks.replacement import replace_partitions
from pulsefold.storage import Folder

_STORED_SCHEMA = struct_of(RECORDS, month_start=DATE)
_SORT_COLUMNS = ("subject_id", "end_datetime")
# The month's partition directory value, using Spark's default partition name for nulls.
_MONTH = "coalesce(string(month_start), '__HIVE_DEFAULT_PARTITION__')"


class RowCountMismatch(RuntimeError):
    """Raised when the per-month row counts of a copy do not match the source."""


class RecordStore:
    """The `records` table in `folder`, partitioned by the month of `end_date`.

    A failed write leaves all partitions unchanged. Concurrent writers are not supported.
    Compaction sorts at most about `sort_rows` rows per task, regardless of file size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = DEFAULTS,
        sort_rows: int = 1_000_000,
    ):
        self.spark = spark
        self.path = f"{folder}/records"
        self.settings = settings
        self.sort_rows = sort_rows
        self._folder = Folder(spark, self.path)
        self._journal = Journal(spark, f"{self.path}/_journal")

    def load(self, raw_records: DataFrame) -> None:
        """Overwrite the table with the records that have valid timestamps.

        Records arrive roughly in time order, so each task sees few months and no shuffle is needed.
        """
        self._finish_compaction()
        replace_partitions(
            timed(self._by_month(raw_records)), self.path, "month_start", self._months()
        )

    def append(self, raw_records: DataFrame) -> None:
        """Append records as new files. Rows without a valid end time go to the null partition."""
        self._finish_compaction()
        write_partitioned(
            self._by_month(raw_records), self.path, "month_start", "append"
        )

    def backfill(self, raw_records: DataFrame, month: date) -> None:
        """Overwrite only the `month` partition, using its `raw_records` with valid timestamps."""
        self._finish_compaction()
        month_start = month.replace(day=1)
        margin = get_max_date_shift(self.settings)
        # Timestamp strings sort by date, so this coarse filter lets the scan skip most row groups.
        bounds = str(month_start - margin), str(
            month_start + timedelta(days=31) + margin
        )
        candidates_df = raw_records.filter(col("end_date").between(*bounds))
        month_df = timed(self._by_month(candidates_df)).filter(
            col("month_start") == month_start
        )
        replace_partitions(month_df, self.path, "month_start", [str(month_start)])

    def compact(self, file_bytes: int = 128 << 20) -> list[str]:
        """Compact fragmented months into files of about `file_bytes`.

        Rows are sorted by subject and end time. The partitions are first staged and their row
        counts validated. If the run fails after that, the next writer completes it from the
        staged copy. Returns the rewritten months.
        """
        self._finish_compaction()
        rewritten_months = set()
        # Merging many small files can reduce total size enough that a month needs a second pass.
        while plan := self._fragmented_months(file_bytes):
            source_df = self.read().filter(expr(_MONTH).isin(*plan))
            _check_counts(self._journal.stage(source_df), source_df)
            self._journal.seal(files=plan)
            self._finish_compaction()
            rewritten_months |= plan.keys()
        return sorted(rewritten_months)

    def read(self) -> DataFrame:
        """Read the stored records, including the `month_start` partition column."""
        stored_df = self._stored()
        if not (pending_change := self._journal.pending()):
            return stored_df
        unaffected_df = stored_df.filter(~expr(_MONTH).isin(*pending_change["files"]))
        return unaffected_df.unionByName(self._journal.rows(_STORED_SCHEMA))

    def inventory(self) -> DataFrame:
        """Return the row count, distinct subject count and sum of values per month and type."""
        return (
            self.read()
            .groupBy("month_start", "type")
            .agg(
                expr("count(*) AS record_count"),
                expr("count(DISTINCT subject_id) AS subjects"),
                exact_sum(col("value")).alias("total"),
            )
        )

    def file_inventory(self) -> DataFrame:
        """Return row, subject, non-null value and file counts, plus total bytes, per month."""
        records_df = self._stored().select(
            "*", "_metadata.file_name", "_metadata.file_size"
        )
        record_stats = records_df.groupBy(struct("month_start").alias("month")).agg(
            expr("count(*) AS record_count"),
            expr("count(DISTINCT subject_id) AS subjects"),
            expr("count(value) AS value_count"),
        )
        files_df = records_df.selectExpr(
            "struct(month_start) AS month", "file_name", "file_size"
        ).distinct()
        file_stats = files_df.groupBy("month").agg(
            expr("count(*) AS files"), expr("sum(file_size) AS size_bytes")
        )
        return record_stats.join(file_stats, "month").selectExpr(
            "month.*", "* EXCEPT (month)"
        )

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(_STORED_SCHEMA).parquet(self.path)

    def _by_month(self, raw_records: DataFrame) -> DataFrame:
        records = normalize_records(raw_records, self.settings)
        return records.withColumn("month_start", trunc("end_date", "month"))

    def _months(self) -> list[str]:
        return [name.removeprefix("month_start=") for name in self._folder.entries()]

    def _fragmented_months(self, file_bytes: int) -> dict[str, int]:
        """Return the target file count for each month that is unsorted or has too many files."""
        plan = {}
        for month in self._months():
            file_sizes = self._folder.entries(f"month_start={month}")
            marker_path = f"month_start={month}/_ordered"
            total_bytes = sum(file_sizes.values())
            is_sorted = self._folder.has(marker_path) and self._folder.read_note(
                marker_path
            ) == sorted(file_sizes)
            if not is_sorted or len(file_sizes) > 1 + 2 * total_bytes / file_bytes:
                plan[month] = max(1, round(total_bytes / file_bytes))
        return plan

    def _finish_compaction(self) -> None:
        if not (pending_change := self._journal.pending()):
            return
        staged_df = self._journal.rows(_STORED_SCHEMA)
        row_counts = dict(staged_df.groupBy(expr(_MONTH)).count().collect())

        def rewrite_partition(month: str, num_files: int) -> None:
            partition_dir = f"month_start={month}"
            month_df = staged_df.filter(expr(_MONTH) == month)
            sort_runs_per_file = math.ceil(
                row_counts.get(month, 1) / num_files / self.sort_rows
            )
            sorted_df = range_partition_and_sort(
                month_df, _SORT_COLUMNS, num_files, sort_runs_per_file
            )
            sorted_df.drop("month_start").write.parquet(
                f"{self.path}/{partition_dir}", mode="overwrite"
            )
            self._folder.write_note(
                f"{partition_dir}/_ordered", sorted(self._folder.entries(partition_dir))
            )

        run_side_by_side(
            self.spark,
            [
                partial(rewrite_partition, *entry)
                for entry in pending_change["files"].items()
            ],
        )
        _check_counts(
            self._stored().filter(expr(_MONTH).isin(*pending_change["files"])),
            staged_df,
        )
        self._journal.finish(pending_change)
        self._journal.stage(self._stored().limit(0))


def _check_counts(copy_df: DataFrame, source_df: DataFrame) -> None:
    actual, expected = (
        dict(df.groupBy("month_start").count().collect()) for df in (copy_df, source_df)
    )
    if actual != expected:
        raise RowCountMismatch(f"Rows per month should be {expected}, but are {actual}")
