"""Validate raw rows and split them into accepted and quarantined sets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pulsefold.operators.columns import check_schema
from pulsefold.plans.quality import flag_invalid_records, flag_invalid_workouts
from pulsefold.schemas import RECORD_TEXT, SUBJECT, WORKOUT_TEXT, struct_of
from pulsefold.vocabulary import OTHER_TOKENS


class InvalidRowsFound(ValueError):
    """Raised when strict validation finds an invalid row."""


@dataclass(frozen=True)
class ValidationResult:
    """Stored validation output. Together, the DataFrames hold exactly the input rows, unchanged."""

    accepted: DataFrame
    quarantined: DataFrame


def validate_records(
    raw_records: DataFrame,
    folder: str,
    strict: bool = False,
    other_tokens: Sequence[str] = OTHER_TOKENS,
) -> ValidationResult:
    """Validate raw records and write them to the `checked_records` table in `folder`.

    Valid rows go to the `outcome=accepted` partition. Invalid rows go to `outcome=quarantined`
    with their failure reasons.

    Raises:
        SchemaMismatch: A required column is missing or has the wrong type.
        InvalidRowsFound: `strict` is True and a row is invalid. Nothing is written.
    """
    check_schema(raw_records, struct_of(SUBJECT, RECORD_TEXT))
    return _split(
        flag_invalid_records(raw_records, other_tokens),
        f"{folder}/checked_records",
        strict,
    )


def validate_workouts(
    raw_workouts: DataFrame, folder: str, strict: bool = False
) -> ValidationResult:
    """Validate raw workouts and write them to `checked_workouts`. See `validate_records`."""
    check_schema(raw_workouts, struct_of(SUBJECT, WORKOUT_TEXT))
    return _split(
        flag_invalid_workouts(raw_workouts), f"{folder}/checked_workouts", strict
    )


def _split(flagged_df: DataFrame, path: str, strict: bool) -> ValidationResult:
    if strict and (invalid_row := flagged_df.filter("reasons IS NOT NULL").first()):
        raise InvalidRowsFound(
            f"Subject {invalid_row.subject_id} has a row with: {invalid_row.reasons}"
        )

    # A single partitioned write validates each row once; two writes would validate it twice.
    outcome_df = flagged_df.withColumn(
        "outcome", expr("if(reasons IS NULL, 'accepted', 'quarantined')")
    )
    writer = outcome_df.write.partitionBy("outcome").option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite")

    stored_df = flagged_df.sparkSession.read.schema(outcome_df.schema).parquet(path)
    return ValidationResult(
        accepted=stored_df.filter("outcome = 'accepted'").drop("outcome", "reasons"),
        quarantined=stored_df.filter("outcome = 'quarantined'").drop("outcome"),
    )
