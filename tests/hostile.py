"""Seeded adversarial input tables with edge cases concentrated in the weeks around a year boundary.

All data is synthetic, and the malformed values are intentional.
"""

import random
from datetime import date, datetime, timedelta

from tests.builders import (
    DISTANCE,
    ELEVATION,
    make_archive_row,
    make_export_xml,
    record,
    sleep_record,
    parse_utc,
    workout,
    make_zip,
)

SUBJECTS = ["hot"] * 6 + ["", "007", ' a,"b"\n', "Ünï/çode 100%+", "Z", "\U0001f3c3"]
SOURCES = ["Watch", "Watch", "watch", "Ring", "", None]
STAGES = ["AsleepCore", "AsleepDeep", "AsleepREM"] * 3 + [
    "Awake",
    "InBed",
    "AsleepUnspecified",
]
ACTIVITIES = ["TraditionalStrengthTraining", "Running"] * 3 + [
    "HighIntensityIntervalTraining",
    "CoreTraining",
    "StrengthTraining",
    "Walking",
    "",
]
MEASUREMENTS = {
    "HeartRate": ["count/min"],
    "RestingHeartRate": ["count/min"],
    "ActiveEnergyBurned": ["Cal", "kJ", "cal", "m"],
    "BasalEnergyBurned": ["Cal", " Cal"],
    "VO2Max": ["mL/min·kg"],
}
MALFORMED_NUMBERS = [
    None,
    "",
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    "72,5",
    "1d",
    "0x1p3",
    "5\n",
    ".",
]
MALFORMED_NUMBERS += [" 61 ", "6.10e+01", "-1", "+.5", "7.", "0", "-0.0", "2.5"]
MALFORMED_TIMESTAMPS = [
    None,
    "",
    "2024-12-30",
    "2024-12-30 08:00:00",
    "2024-12-30T08:00:00 -0500",
    "30.12.2024 08:00:00 -0500",
    "2025-02-29 08:00:00 -0500",
    "2024-12-30 24:00:00 -0500",
    "2024-12-30 08:00:60 -0500",
    "2024-12-30 08:00:00 -0560",
    "2024-12-30 08:00:00 -0500\n",
    "2023-12-31 21:00:00 +0000",
    "2024-03-10 02:30:00 -0330",
    "2026-06-01 00:00:00 +1400",
]


def generate_adversarial_tables(seed: int = 7) -> dict[str, list[dict]]:
    gen = _AdversarialDataGenerator(random.Random(seed))
    records = gen.with_repeats(
        [gen.record() for _ in range(5000)] + gen.unstaged_nights()
    )
    workouts = gen.with_repeats([gen.workout() for _ in range(700)])
    return {
        "raw_records": records,
        "raw_workouts": workouts,
        "export_archives": gen.archives(records, workouts),
        "subjects": [
            {"subject_id": "hot", "birth_date": date(1980, 1, 1), "sex": "Male"},
            {
                "subject_id": "",
                "birth_date": date(1989, 12, 31),
                "sleep_shift_hours": 0,
            },
            {
                "subject_id": "007",
                "birth_date": date(1961, 5, 5),
                "sleep_shift_hours": -27,
            },
            {"subject_id": "Z", "sex": "male", "min_date": date(2023, 1, 1)},
            {"subject_id": "\U0001f3c3", "weeks_after": date(2024, 12, 29)},
            {"subject_id": "Ünï/çode 100%+", "regimen_cutoff": date(2030, 1, 1)},
            {"subject_id": "absent", "sleep_shift_hours": 6},
        ],
        "unit_factors": [
            {"unit": unit, "base_unit": base_unit, "factor": factor}
            for unit, base_unit, factor in [
                ("Cal", "kcal", 1.0),
                ("kJ", "kcal", 0.239),
                ("min", "min", 1.0),
                ("mi", "m", 1609.344),
                ("cm", "m", 0.01),
                ("m", "m", 1.0),
            ]
        ],
    }


class _AdversarialDataGenerator:
    def __init__(self, chance: random.Random):
        self.chance, self.pick = chance, chance.choice

    def usually(self, default, edge_cases: list):
        return self.pick(edge_cases) if self.chance.random() < 0.04 else default

    def number(self, low: int, high: int) -> str | None:
        return self.usually(
            str(self.chance.randint(low * 20, high * 20) / 20), MALFORMED_NUMBERS
        )

    def common_columns(self, durations_min: list[int]) -> dict:
        """Build shared columns, with times on a 5-minute grid (+/- 1s) to hit boundary cases."""
        start = datetime(2024, 12, 20, 17) + timedelta(
            days=self.chance.randrange(20),
            minutes=5 * self.chance.randrange(100),
            seconds=self.pick([0, 0, 0, 1, -1]),
        )
        end = start + timedelta(
            minutes=self.usually(self.pick(durations_min), [-1, 0, 1440, 3000])
        )
        offset = self.pick(["+0000", "+0000", "-0330"])
        return {
            "subject_id": self.pick(SUBJECTS),
            "start_date": self.usually(f"{start} {offset}", MALFORMED_TIMESTAMPS),
            "end_date": self.usually(
                f"{end} {self.usually(offset, ['+0100'])}", MALFORMED_TIMESTAMPS
            ),
            "received_at": parse_utc(
                str(end + timedelta(days=self.pick([0, 2, 9]), microseconds=999))
            ),
        }

    def record(self) -> dict:
        if self.chance.random() < 0.45:
            row = sleep_record(self.pick(STAGES), "", "") | self.common_columns(
                [5, 15, 30, 45, 90]
            )
        else:
            metric = self.pick(list(MEASUREMENTS))
            unit = self.usually(self.pick(MEASUREMENTS[metric]), [None, ""])
            row = record(
                metric, self.number(45, 75), "", unit=unit
            ) | self.common_columns([0, 0, 95])
        edge_case_types = [
            None,
            "",
            "StepCount",
            "HKDataTypeSleepDurationGoal",
            "é" * 24 + "VO2Max",
        ]
        return row | {
            "type": self.usually(row["type"], edge_case_types),
            "source_name": self.pick(SOURCES),
            "source_version": self.pick(["9", "10", None]),
        }

    def unstaged_nights(self) -> list[dict]:
        end_times = [
            "2025-02-01 01:00:01",
            "2025-02-02 01:00:07",
            "2025-02-03 08:30:00",
        ]
        return [
            sleep_record("AsleepUnspecified", f"{end[:10]} 01:00", end, subject_id="Z")
            for end in end_times
        ]

    def workout(self) -> dict:
        statistics = [
            {
                "type": self.pick([DISTANCE, "Other", None]),
                "sum": self.number(0, 9),
                "unit": unit,
            }
            for unit in self.chance.choices(
                ["mi", "km", None], k=self.chance.randrange(4)
            )
        ]
        metadata = [
            {
                "key": self.pick([ELEVATION, "Note", None]),
                "value": amount and amount + unit,
            }
            for unit in self.chance.choices(
                [" cm", "", " ", "  ft up"], k=self.chance.randrange(4)
            )
            for amount in [self.number(0, 3000)]
        ]
        row = workout(self.pick(ACTIVITIES), self.number(0, 60), "", "")
        return row | {
            "workout_activity_type": self.usually(
                row["workout_activity_type"], [None, "Running"]
            ),
            "duration_unit": self.usually("min", ["hr", None]),
            "statistics": self.usually(statistics, [None, [None]]),
            "metadata": self.usually(metadata, [None, [None]]),
            **self.common_columns([10, 20, 30, 40, 60, 120]),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        duplicates = self.chance.sample(rows, len(rows) // 20)
        return (
            rows
            + duplicates
            + [
                row | {"received_at": parse_utc("2025-03-01")}
                for row in duplicates[::2]
            ]
        )

    def archives(self, records: list[dict], workouts: list[dict]) -> list[dict]:
        def make_export() -> str:
            return make_export_xml(
                self.chance.choices(records[:300], k=250), workouts[:40]
            )

        truncated_zip = make_zip(make_export())[:-30]
        malformed_xml_zip = make_zip(make_export()[:-20])
        archives_by_subject = {
            "hot": [make_zip(make_export()) for _ in range(4)],
            "": [make_zip(make_export()), malformed_xml_zip],
            "007": [make_zip(make_export()), make_zip(make_export_xml())],
            "Ünï çode 100%+": [b"", truncated_zip, make_zip(make_export())],
            "Z": [
                make_zip(make_export(), "export.xml"),
                make_zip(make_export_xml(workouts=workouts[:9])),
            ],
            "\U0001f3c3": [make_zip(make_export_xml(records[:200]))],
        }
        timestamps = ["2024-12-30", "2025-01-01", "2025-01-01", "2025-02-01"]
        return [
            make_archive_row("hot", "Export.ZIP", "2025-03-01", make_zip(make_export()))
        ] + [
            make_archive_row(
                subject, f"export ({index}).zip", timestamps[index], content
            )
            for subject, contents in archives_by_subject.items()
            for index, content in enumerate(contents)
        ]
