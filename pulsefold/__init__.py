"""Wearable health analytics on Spark: daily tables and reports from per-subject exports."""

from pulsefold.plans.daily import daily_summary
from pulsefold.plans.normalize import normalize_records, normalize_workouts
from pulsefold.plans.reports import (
    regimen_boxplots,
    sleep_boxplots,
    vo2max_series,
    workouts_grouped,
)
from pulsefold.settings import Settings

__all__ = [
    "Settings",
    "daily_summary",
    "normalize_records",
    "normalize_workouts",
    "regimen_boxplots",
    "sleep_boxplots",
    "vo2max_series",
    "workouts_grouped",
]
