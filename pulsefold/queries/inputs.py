"""Input tables of a data directory and the derived DataFrames shared by queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pulsefold.plans.daily import daily_summary
from pulsefold.plans.normalize import parse_records, parse_workouts
from pulsefold.plans.reports import restrict_to_reported_weeks
from pulsefold.sources.tables import read_table


@dataclass(frozen=True)
class Inputs:
    """Lazy views over a data directory. Only the tables that a query reads need to exist."""

    spark: SparkSession
    data_dir: str

    @property
    def raw_records(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "raw_records")

    @property
    def raw_workouts(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "raw_workouts")

    @property
    def archives(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "export_archives")

    @property
    def subjects(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "subjects")

    @property
    def unit_factors(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "unit_factors")

    @property
    def records(self) -> DataFrame:
        return parse_records(self.raw_records)

    @property
    def workouts(self) -> DataFrame:
        return parse_workouts(self.raw_workouts)

    @property
    def daily(self) -> DataFrame:
        return daily_summary(self.records, self.workouts)

    @property
    def daily_without_workouts(self) -> DataFrame:
        return daily_summary(self.records)

    @property
    def days_of_reported_weeks(self) -> DataFrame:
        return daily_summary(self.records, settings=restrict_to_reported_weeks())
