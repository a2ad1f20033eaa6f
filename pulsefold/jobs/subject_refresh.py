"""Incremental refresh: reload only the subjects that have a new export."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros
from pyspark.sql.types import StructType

from pulsefold.concurrency import run_side_by_side
from pulsefold.jobs.output_tables import build_output_tables, parse_extracted_rows
from pulsefold.schemas import TIMESTAMP, INT, STRING, output_schemas, struct_of
from pulsefold.settings import DEFAULTS, Settings
from pulsefold.sinks.journal import Journal
from pulsefold.sinks.partitioned import PartitionedTable, by_subject
from pulsefold.sources.exports import (
    get_corrupt_files,
    extract_exports,
    is_export,
    latest_exports,
)

_FILE = struct_of(path=STRING, subject_id=STRING, modified_at=TIMESTAMP)


class SubjectTables:
    """The five output tables in `folder`, hash-partitioned by subject.

    Two metadata tables are stored with them: `sources` records the archive and run each subject
    was loaded from, and `quarantine` lists unreadable archives with their errors. A run opens only
    the archives it needs and rewrites only the affected partitions. An interrupted run is
    completed by the next one, so all five tables eventually reflect the same archive per subject.

    The partition count is fixed to `settings.subject_buckets` when the tables are created.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        self.spark, self.settings = spark, settings
        partitioning = by_subject(spark, folder, settings.subject_buckets)

        def make_table(name: str, schema: StructType) -> PartitionedTable:
            return PartitionedTable(spark, f"{folder}/{name}", schema, partitioning)

        self.tables = {
            name: make_table(name, schema)
            for name, schema in output_schemas(settings).items()
        }
        self.sources = make_table("sources", struct_of(_FILE, loaded_in_run=INT))
        self.quarantine = make_table(
            "quarantine", struct_of(_FILE, status=STRING, detail=STRING)
        )
        self._journal = Journal(spark, f"{folder}/_journal")

    def refresh(self, files_df: DataFrame, run: int) -> None:
        """Reload subjects whose latest export is unprocessed, given a full file listing.

        If that export is unreadable, the subject's existing rows are kept.
        """
        self._finish_load()
        processed_df = self.sources.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        new_exports_df = latest_exports(files_df).join(
            processed_df, _FILE.names, "left_anti"
        )
        min_modified_micros = new_exports_df.selectExpr(
            "unix_micros(min(modified_at))"
        ).first()[0]
        if min_modified_micros is None:
            return
        # This filter is pushed down to the scan, so the contents of older archives are not read.
        recent_df = files_df.filter(
            col("modified_at") >= timestamp_micros(lit(min_modified_micros))
        )
        new_exports_df = self.sources.hold(new_exports_df.select("path"), "picks")
        extract_exports(recent_df, new_exports_df, keep=self._journal.stage)
        self._journal.seal(run=run, only_newer=False)
        self._finish_load()

    def receive(self, files_df: DataFrame, run: int) -> None:
        """Load each subject's latest readable export from newly arrived files.

        Files may arrive out of order. Subjects already loaded from a newer file are unchanged.
        """
        self._finish_load()
        extract_exports(
            files_df.filter(is_export(col("path"))), keep=self._journal.stage
        )
        self._journal.seal(run=run, only_newer=True)
        self._finish_load()

    def read(self, name: str) -> DataFrame:
        """Read an output table from storage."""
        return self.tables[name].read()

    def read_with_source(self, name: str) -> DataFrame:
        """Read an output table with the lineage columns `source_path` and `loaded_in_run`."""
        lineage_df = (
            self.sources.read()
            .withColumnRenamed("path", "source_path")
            .drop("modified_at")
        )
        return self.read(name).join(lineage_df, "subject_id")

    def _winners(self, status_df: DataFrame, run: int, only_newer: bool) -> DataFrame:
        """Return each subject's latest readable file, in the `sources` schema."""
        latest_df = latest_exports(status_df.filter("verdict.status = 'ok'"))
        if only_newer:
            partitioning = self.sources.partitioning
            loaded_df = self.sources.read(
                partitioning.among(partitioning.of(latest_df))
            )
            loaded_df = loaded_df.selectExpr(
                "subject_id", "struct(modified_at, path) AS loaded"
            )
            # Include the already loaded file, as its load may have failed between table writes.
            is_current = "loaded IS NULL OR struct(modified_at, path) >= loaded"
            latest_df = latest_df.join(loaded_df, "subject_id", "left").filter(
                is_current
            )
        return latest_df.select(*_FILE.names, lit(run).alias("loaded_in_run"))

    def _finish_load(self) -> None:
        """Apply the journal's pending load, if any, to all tables. This is idempotent."""
        if not (pending_load := self._journal.pending()):
            return
        extracted_df = self._journal.rows()
        status_df = extracted_df.filter("verdict.status IS NOT NULL")
        latest_df = self._winners(
            status_df, pending_load["run"], pending_load["only_newer"]
        )
        updates_df = self.sources.hold(latest_df, "winners")
        partitions = self.sources.partitioning.of(updates_df)
        parsed_dfs = parse_extracted_rows(
            extracted_df.join(updates_df, "path", "left_semi"), self.settings
        )
        materialize_daily = partial(self.tables["health_record"].hold, name="daily")

        def replace_subjects(table: PartitionedTable, new_df: DataFrame) -> None:
            table.rewrite(
                partitions,
                lambda df: df.join(updates_df, "subject_id", "left_anti").unionByName(
                    new_df
                ),
            )

        writes = [
            partial(self.quarantine.upsert, get_corrupt_files(status_df), _FILE.names),
            partial(replace_subjects, self.sources, updates_df),
        ]
        for name, output_df in build_output_tables(
            *parsed_dfs, self.settings, materialize_daily
        ).items():
            writes.append(partial(replace_subjects, self.tables[name], output_df))
        run_side_by_side(self.spark, writes)
        self._journal.finish(pending_load)
