"""Settings for the daily table, its downstream reports and their storage layout."""

import re
from collections import Counter
from dataclasses import dataclass, fields
from datetime import date
from typing import Literal, get_args, get_origin

from pulsefold import vocabulary

SLEEP_COLUMNS = ("CoreSleepHours", "DeepSleepHours", "REMSleepHours", "TotalSleepHours")
RUNNING_COLUMNS = ("RunningMiles", "RunningMetersAscended")

# Columns that jobs add to the daily table. Their other columns all contain an underscore, so they
# cannot collide with configured names.
_RESERVED_COLUMNS = ("bucket", "minutes", "records", "regimen", "revised", "touched")


class _Checked:
    """Dataclass mixin that validates field values against their declared types."""

    def __post_init__(self) -> None:
        for field in fields(self):
            if not _has_type(value := getattr(self, field.name), field.type):
                raise ValueError(
                    f"{field.name} must be {_describe_type(field.type)}, not {value!r}"
                )


def _has_type(value: object, type_hint: type) -> bool:
    if get_origin(type_hint) is Literal:
        return value in get_args(type_hint)
    if get_origin(type_hint) is tuple:
        return type(value) is tuple and all(
            _has_type(item, get_args(type_hint)[0]) for item in value
        )
    return type(value) is type_hint


def _describe_type(type_hint: type) -> str:
    if get_origin(type_hint) is Literal:
        return " or ".join(map(repr, get_args(type_hint)))
    return (
        f"a list of {get_args(type_hint)[0].__name__}"
        if get_origin(type_hint)
        else f"a {type_hint.__name__}"
    )


def _reject_duplicates(message: str, names: list[str]) -> None:
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"{message}: {', '.join(duplicates)}")


@dataclass(frozen=True)
class Metric(_Checked):
    """A record type summed per day into `column`, rounded to a whole number if `whole` is set."""

    type: str
    column: str
    whole: bool = False


@dataclass(frozen=True)
class Activity(_Checked):
    """A workout activity and the names of its daily `minutes` and 0/1 `flag` columns."""

    type: str
    minutes: str
    flag: str


@dataclass(frozen=True)
class Settings(_Checked):
    """Analysis settings. Types and activities are named without their prefix.

    Attributes:
        sleep_shift_hours: Offset added to sleep timestamps before deriving their date, so that
            evening sleep is attributed to the following morning.
        min_date: First day of the daily table.
        weeks_after: Sleep box plots cover the weeks that end after this day.
        regimen_cutoff: First day of training regimen B.
        resting_heart_rate: How a day's resting heart rate readings are aggregated. The daily
            table is defined with their sum; "mean" gives a true average.
        strict: Fail on a record value that is neither a number nor a known category, instead of
            parsing it as null.
        other_tokens: Known category values other than the sleep stages. Extend them when devices
            start to send new ones.
        metrics: Metrics in the daily table. Including both energy types also adds their total.
        activities: Activities in the daily table. Running also adds distance and elevation gain.
        series_type: The record type whose individual readings populate the `vo2max` table.
        distance_statistic: The workout statistic that holds the distance.
        elevation_key: The workout metadata key that holds the elevation gain.
        subject_buckets: Number of hash buckets for tables partitioned by subject. Updating a
            subject rewrites its whole bucket, so aim for about 10 MB per bucket.
        buckets_per_month: Like `subject_buckets`, but per month of the month-partitioned daily
            table. At most 1000.
    """

    sleep_shift_hours: int = 4
    min_date: date = date(2024, 1, 1)
    weeks_after: date = date(2024, 11, 17)
    regimen_cutoff: date = date(2024, 12, 31)
    resting_heart_rate: Literal["sum", "mean"] = "sum"
    strict: bool = False
    other_tokens: tuple[str, ...] = vocabulary.OTHER_TOKENS
    metrics: tuple[Metric, ...] = (
        Metric(vocabulary.RESTING_HEART_RATE, "AvgRestingHeartRateBPM"),
        Metric(vocabulary.ACTIVE_ENERGY, "ActiveCaloriesBurned", whole=True),
        Metric(vocabulary.BASAL_ENERGY, "BasalCaloriesBurned", whole=True),
    )
    activities: tuple[Activity, ...] = (
        Activity(vocabulary.STRENGTH, "StrengthTrainingMinutes", "StrengthTrained"),
        Activity(vocabulary.RUNNING, "RunningMinutes", "Ran"),
        Activity(vocabulary.HIIT, "HIITMinutes", "HIITTrained"),
        Activity(vocabulary.CORE_TRAINING, "CoreTrainingMinutes", "CoreTrained"),
    )
    series_type: str = vocabulary.VO2MAX
    distance_statistic: str = vocabulary.DISTANCE_STATISTIC
    elevation_key: str = vocabulary.ELEVATION_KEY
    subject_buckets: int = 64
    buckets_per_month: int = 8

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.subject_buckets < 1 or not 1 <= self.buckets_per_month <= 1000:
            raise ValueError(
                "subject_buckets must be positive, and buckets_per_month 1 to 1000"
            )
        names = [name for name, _ in self.daily_columns]
        if invalid := [
            name for name in names if not re.fullmatch("[A-Za-z][A-Za-z0-9]*", name)
        ]:
            raise ValueError(
                f"Column names must be a letter and then letters or digits: {invalid}"
            )
        _reject_duplicates(
            "Column names clash", [n.lower() for n in (*names, *_RESERVED_COLUMNS)]
        )
        _reject_duplicates(
            "Metrics are listed twice", [metric.type for metric in self.metrics]
        )
        _reject_duplicates(
            "Activities are listed twice",
            [activity.type for activity in self.activities],
        )

    @property
    def totals(self) -> dict[str, tuple[str, ...]]:
        """Mapping from each total column of the daily table to the columns it sums."""
        energy_types = (vocabulary.ACTIVE_ENERGY, vocabulary.BASAL_ENERGY)
        energy_cols = tuple(
            metric.column for metric in self.metrics if metric.type in energy_types
        )
        return {
            "TotalSleepHours": SLEEP_COLUMNS[:3],
            **({"TotalCaloriesBurned": energy_cols} if len(energy_cols) == 2 else {}),
            "TotalWorkoutMinutes": tuple(
                activity.minutes for activity in self.activities
            ),
        }

    @property
    def flags(self) -> dict[str, str]:
        """Mapping from each flag column of the daily table to its source minutes column."""
        activity_flags = {
            activity.flag: activity.minutes for activity in self.activities
        }
        return activity_flags | {"Exercised": "TotalWorkoutMinutes"}

    @property
    def workout_columns(self) -> list[str]:
        """The daily table's columns that are aggregated from workouts."""
        return [
            name
            for activity in self.activities
            for name in (
                activity.minutes,
                *(RUNNING_COLUMNS if activity.type == vocabulary.RUNNING else ()),
            )
        ]

    @property
    def daily_columns(self) -> list[tuple[str, type]]:
        """The daily table's columns after `subject_id`, as ordered (name, Python type) pairs."""
        columns = [("EndDate", date), ("Weekday", str)]
        columns += [
            (name + suffix, float)
            for suffix in ("", "NextNight")
            for name in SLEEP_COLUMNS
        ]
        for metric in self.metrics:
            columns.append((metric.column, float))
            if metric.column in self.totals.get("TotalCaloriesBurned", ())[1:]:
                columns.append(("TotalCaloriesBurned", float))
        columns += [
            (n, float if n in RUNNING_COLUMNS else int) for n in self.workout_columns
        ]
        columns += [("TotalWorkoutMinutes", int), ("WeekEndingDate", date)]
        return [
            *columns,
            *((activity.flag, int) for activity in self.activities),
            ("Exercised", int),
        ]


DEFAULTS = Settings()
