"""Readers for the input tables, each stored as `<name>.parquet` in one data folder."""

from pyspark.sql import DataFrame, SparkSession

from pulsefold.schemas import INPUT_TABLES

# By default a file stream ignores files that are a week older than the newest it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream input table `name` from Parquet files that arrive under `folder`."""
    reader = spark.readStream.schema(INPUT_TABLES[name]).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    reader = reader.option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)
