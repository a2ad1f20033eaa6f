"""Storage for all tables derived from synced rows, with support for per-subject erasure."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from pulsefold.concurrency import run_side_by_side
from pulsefold.functions.times import DAY
from pulsefold.jobs.output_tables import build_output_tables
from pulsefold.plans.normalize import normalize_records, normalize_workouts
from pulsefold.schemas import RECORDS, WORKOUTS, output_schemas
from pulsefold.settings import DEFAULTS, Settings
from pulsefold.sinks.partitioned import PartitionedTable, by_subject
from pulsefold.storage import Folder, make_unique_path, store


def expired_subjects(
    raw_records: DataFrame, raw_workouts: DataFrame, days: int
) -> DataFrame:
    """Return subjects whose latest `received_at` is more than `days` before the overall latest."""
    columns = ("subject_id", "unix_micros(received_at) AS received")
    received_times = raw_records.selectExpr(*columns).union(
        raw_workouts.selectExpr(*columns)
    )
    latest_by_subject = received_times.groupBy("subject_id").agg(
        expr("max(received) AS received")
    )
    max_received = latest_by_subject.agg(F.max("received")).scalar()
    return latest_by_subject.filter(
        col("received") < max_received - days * DAY * 10**6
    ).select("subject_id")


class SubjectStore:
    """Records, workouts and the five output tables in `folder`, hash-partitioned by subject.

    Erasure rewrites only the partitions that contain a requested subject. Their old files are
    replaced, and each table's journal contains only the retained rows.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        self.spark, self.settings = spark, settings
        self._buckets = by_subject(spark, folder, settings.subject_buckets)
        schemas = {"records": RECORDS, "workouts": WORKOUTS, **output_schemas(settings)}
        self.tables = {
            name: PartitionedTable(spark, f"{folder}/{name}", schema, self._buckets)
            for name, schema in schemas.items()
        }

    def load(self, raw_records: DataFrame, raw_workouts: DataFrame) -> None:
        """Overwrite all seven tables, deriving downstream tables from the stored upstream ones."""
        subjects = raw_records.select("subject_id").union(
            raw_workouts.select("subject_id")
        )
        input_partitions = self._buckets.of(subjects)

        def overwrite_tables(table_dfs: Mapping[str, DataFrame]) -> list[DataFrame]:
            writes = [
                partial(self.tables[name].replace, df, input_partitions)
                for name, df in table_dfs.items()
            ]
            run_side_by_side(self.spark, writes)
            return [self.tables[name].read() for name in table_dfs]

        normalized = overwrite_tables(
            {
                "records": normalize_records(raw_records, self.settings),
                "workouts": normalize_workouts(raw_workouts, self.settings),
            }
        )
        reports = build_output_tables(
            *normalized,
            self.settings,
            keep=lambda daily: overwrite_tables({"health_record": daily})[0],
        )
        overwrite_tables(
            {name: df for name, df in reports.items() if name != "health_record"}
        )

    def erase(self, subjects: DataFrame, run_folder: str | None = None) -> DataFrame:
        """Delete all rows for the given `subject_id`s and write `<run_folder>/audit`.

        A failed erasure never loses other subjects' rows. Rerun it to complete the deletion,
        using the same `run_folder` to preserve the first attempt's row counts.

        Returns:
            One audit row per `table_name` and subject: `erased`, `rows_before` and `rows_after`.
        """
        run_dir = Folder(
            self.spark, run_folder or make_unique_path(self.spark, "erasure")
        )
        ids_to_erase = store(
            subjects.select("subject_id").distinct(), f"{run_dir.path}/listed"
        )
        for table in self.tables.values():
            table.begin(None)
        if not run_dir.holds_finished_write("before"):
            store(self._row_counts("rows_before"), f"{run_dir.path}/before")
        counts_before = self.spark.read.parquet(f"{run_dir.path}/before")

        def erase_from(table: PartitionedTable) -> None:
            affected_partitions = self._buckets.of(
                table.read(bucket_filter).join(ids_to_erase, "subject_id", "left_semi")
            )
            table.rewrite(
                affected_partitions,
                lambda stored: stored.join(ids_to_erase, "subject_id", "left_anti"),
            )

        bucket_filter = self._buckets.among(self._buckets.of(ids_to_erase))
        run_side_by_side(
            self.spark, [partial(erase_from, table) for table in self.tables.values()]
        )
        audit = (
            counts_before.join(
                ids_to_erase.withColumn("erased", lit(True)), "subject_id", "left"
            )
            .join(self._row_counts("rows_after"), ["table_name", "subject_id"], "left")
            .fillna({"erased": False, "rows_after": 0})
            .select("table_name", "subject_id", "erased", "rows_before", "rows_after")
        )
        return store(audit, f"{run_dir.path}/audit")

    def _row_counts(self, count_column: str) -> DataFrame:
        table_dfs = (
            table.read().select(lit(name).alias("table_name"), "subject_id")
            for name, table in self.tables.items()
        )
        union_df = reduce(DataFrame.union, table_dfs)
        return union_df.groupBy("table_name", "subject_id").agg(
            count("*").alias(count_column)
        )
