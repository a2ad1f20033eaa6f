"""Build the five output tables from records and workouts."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from pulsefold.plans import reports
from pulsefold.plans.daily import daily_summary
from pulsefold.plans.normalize import parse_records, parse_workouts
from pulsefold.settings import Settings
from pulsefold.sources.exports import scan_records, scan_workouts
from pulsefold.storage import materialize


def parse_extracted_rows(
    extracted: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Parse the output of `extract_exports` into typed records and workouts."""
    records = scan_records(extracted)
    workouts = scan_workouts(extracted)
    return parse_records(records, settings), parse_workouts(workouts, settings)


def build_output_tables(
    records: DataFrame,
    workouts: DataFrame,
    settings: Settings,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> dict[str, DataFrame]:
    """Build the five output DataFrames.

    Three of them depend on the daily summary, so `keep` materializes it eagerly.
    """
    daily = keep(daily_summary(records, workouts, settings))
    return {
        "health_record": daily,
        "workouts_grouped": reports.workouts_grouped(workouts),
        "vo2max": reports.vo2max_series(records, settings),
        "sleep_boxplots": reports.sleep_boxplots(daily, settings),
        "regimen_boxplots": reports.regimen_boxplots(daily, settings),
    }
