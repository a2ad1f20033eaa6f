"""Staging for extracted export data, so each archive is parsed only once."""

from pyspark.sql import DataFrame, SparkSession

from pulsefold.sources.exports import (
    Materializer,
    get_corrupt_files,
    extract_exports,
    drop_corrupt_file_rows,
    latest_exports,
)
from pulsefold.storage import Folder, store


def make_staging_writer(folder: str) -> Materializer:
    """Return a materializer that writes extracted rows to `<folder>/unpacked`.

    Corrupt files are recorded in `<folder>/quarantine`.
    """

    def write_to_staging(extracted_df: DataFrame) -> DataFrame:
        staged_df = store(extracted_df, f"{folder}/unpacked")
        get_corrupt_files(staged_df).write.parquet(
            f"{folder}/quarantine", mode="overwrite"
        )
        return staged_df

    return write_to_staging


def stage_latest_exports(files: DataFrame, folder: str) -> DataFrame:
    """Stage each subject's latest export in `folder` and return its records and workouts."""
    return extract_exports(files, latest_exports(files), make_staging_writer(folder))


def read_staged_exports(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read the output of a completed `stage_latest_exports` run in `folder`, or return None."""
    if Folder(spark, folder).holds_finished_write("quarantine"):
        return drop_corrupt_file_rows(spark.read.parquet(f"{folder}/unpacked"))
    return None
