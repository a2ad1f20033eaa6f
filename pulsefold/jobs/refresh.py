"""Full refresh: rebuild all five output tables from each subject's latest export."""

import logging
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pulsefold.jobs.config import RefreshConfig
from pulsefold.jobs.extraction import stage_latest_exports, read_staged_exports
from pulsefold.jobs.output_tables import build_output_tables, parse_extracted_rows
from pulsefold.schemas import OUTPUT_TABLES, output_schemas
from pulsefold.sinks.targets import overwrite_table
from pulsefold.storage import Folder, make_unique_path

logger = logging.getLogger(__name__)

# Per table: the expression for its date range and the column summed for its control total.
_CONTROL_COLUMNS = {
    "health_record": ("EndDate", "TotalCaloriesBurned"),
    "workouts_grouped": ("end_date", "duration"),
    "vo2max": ("end_date", "value"),
    "sleep_boxplots": ("WeekEndingDate", "Median"),
    "regimen_boxplots": ("date(NULL)", "Median"),
}


class NoExportsFound(RuntimeError):
    """Raised when a refresh finds no readable export, usually due to a wrong path or layout."""


@dataclass(frozen=True)
class RefreshReport:
    """Extraction and load counts for a refresh."""

    archives_read: int
    archives_quarantined: int
    records_extracted: int
    workouts_extracted: int
    rows_loaded: dict[str, int]


class Refresh:
    """A single, resumable run of the full refresh.

    `run_folder` stores the staged rows, the `quarantine` of unreadable archives and a completion
    marker for each loaded table. Restarting with the same folder resumes the run: the staged rows
    are reused, even if newer exports have arrived, and completed tables are skipped. A subject
    whose latest export is unreadable gets no rows.
    """

    def __init__(
        self, spark: SparkSession, config: RefreshConfig, run_folder: str | None = None
    ):
        self.spark, self.config = spark, config
        self.run_folder = run_folder or make_unique_path(spark, "refresh")
        self._loads = Folder(spark, f"{self.run_folder}/loads")

    def run(self, allow_empty: bool = True) -> RefreshReport:
        """Load all pending tables and return a report for the whole run.

        Raises:
            NoExportsFound: No export is readable and `allow_empty` is False. No table is modified.
        """
        counts = self._extracted.filter("verdict.status IS NOT NULL").selectExpr(
            "count_if(verdict.status = 'ok') AS readable",
            "count_if(verdict.status != 'ok')",
            "coalesce(sum(verdict.record_count), 0)",
            "coalesce(sum(verdict.workout_count), 0)",
        )
        counts = counts.first()
        if not counts.readable and not allow_empty:
            raise NoExportsFound(
                "The source has no readable export, so all tables would be emptied"
            )
        for table_name in self.pending():
            self.load(table_name)
        rows_loaded = {
            name: self._loads.read_note(name)["rows"] for name in OUTPUT_TABLES
        }
        report = RefreshReport(*counts, rows_loaded=rows_loaded)
        logger.info("Finished the refresh in %s: %s", self.run_folder, report)
        return report

    def pending(self) -> list[str]:
        """Return the names of the tables this run has not loaded yet, in load order."""
        return [name for name in OUTPUT_TABLES if not self._loads.has(name)]

    def load(self, name: str) -> None:
        """Overwrite a pending table and write its completion marker."""
        df = overwrite_table(
            self._tables[name], name, self.config.targets, self.config.settings
        )
        row_count = df.count()
        self._loads.write_note(name, {"rows": row_count})
        logger.info("Loaded %d rows into %s", row_count, name)

    def read(self, name: str) -> DataFrame:
        """Read an output table from its target."""
        return self.config.targets[name].read(
            self.spark, output_schemas(self.config.settings)[name]
        )

    def control_totals(self) -> DataFrame:
        """Return the row count, date range and sum per table and subject, to reconcile loads."""
        control_columns = dict(_CONTROL_COLUMNS)
        if "TotalCaloriesBurned" not in self.config.settings.totals:
            control_columns["health_record"] = ("EndDate", "TotalSleepHours")
        metric_dfs = [
            self.read(name).selectExpr(
                f"'{name}' AS table_name",
                "subject_id",
                f"{date_expr} AS day",
                f"{metric} AS figure",
            )
            for name, (date_expr, metric) in control_columns.items()
        ]
        return (
            reduce(DataFrame.unionByName, metric_dfs)
            .groupBy("table_name", "subject_id")
            .agg(
                expr("count(*) AS row_count"),
                expr("min(day) AS first_date"),
                expr("max(day) AS last_date"),
                expr("sum(figure) AS control_total"),
            )
        )

    @cached_property
    def _extracted(self) -> DataFrame:
        if (staged_df := read_staged_exports(self.spark, self.run_folder)) is not None:
            return staged_df
        return stage_latest_exports(
            self.config.source.files(self.spark), self.run_folder
        )

    @cached_property
    def _tables(self) -> dict[str, DataFrame]:
        settings = self.config.settings
        return build_output_tables(
            *parse_extracted_rows(self._extracted, settings), settings
        )
