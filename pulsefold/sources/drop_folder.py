"""List the files in `<folder>/subject_id=<id>/` without reading their contents.

A listing has the archive table's columns, with `content` set to null, plus `size_bytes`.
"""

import logging
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_extract,
    regexp_replace,
    try_url_decode,
)

from pulsefold.sources import stored_files
from pulsefold.sources.tables import UNLIMITED_FILE_AGE_OPTIONS
from pulsefold.storage import Folder, materialize

logger = logging.getLogger(__name__)

cloudpickle.register_pickle_by_value(stored_files)

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long"
_SUBJECT_FOLDER_PATTERN = r"/subject_id=([^/]*)/[^/]*\z"


def list_drop_folder(
    spark: SparkSession, folder: str, file_name: str | None = None
) -> DataFrame:
    """List the current files, including empty ones, optionally filtered by `file_name`.

    Executors list the subject folders in parallel, and the result is materialized so that every
    consumer sees the same snapshot. Files outside a subject folder are skipped with a warning.
    """
    entry_schema = f"{_LISTING_SCHEMA}, is_folder boolean"
    root_df = spark.range(1, numPartitions=1).select(
        lit(Folder(spark, folder).uri).alias("path")
    )
    top_level_df = root_df.mapInArrow(
        partial(stored_files.list_folders, recursive=False), entry_schema
    )
    top_level_df = materialize(
        top_level_df.repartition(spark.sparkContext.defaultParallelism, "path")
    )
    nested_df = top_level_df.filter("is_folder").mapInArrow(
        partial(stored_files.list_folders, recursive=True), entry_schema
    )
    files_df = materialize(top_level_df.union(nested_df).filter("NOT is_folder"))

    skipped_count, example_path = (
        files_df.filter(~_has_subject()).agg(count("*"), F.min("path")).first()
    )
    if skipped_count:
        logger.warning(
            "%d files belong to no subject and are ignored, such as %s",
            skipped_count,
            example_path,
        )
    if file_name:
        files_df = files_df.filter(col("path").endswith(f"/{file_name}"))
    return _with_subject_id(files_df)


def watch_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a listing of files as they arrive. Each must appear atomically, under a new name.

    Spark's streaming file source skips empty files. A stream never loads unreadable files anyway,
    so no table is affected, but empty files do not show up in its quarantine.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, **UNLIMITED_FILE_AGE_OPTIONS
    )
    schema = f"{_LISTING_SCHEMA}, content binary"
    return _with_subject_id(reader.load(folder, format="binaryFile", schema=schema))


def _has_subject():
    return col("path").rlike(_SUBJECT_FOLDER_PATTERN)


def _with_subject_id(files_df: DataFrame) -> DataFrame:
    encoded_id = regexp_extract("path", _SUBJECT_FOLDER_PATTERN, 1)
    # Folder names are percent-encoded, but a plus sign is literal and must not decode to a space.
    decoded_id = try_url_decode(regexp_replace(encoded_id, r"\+", "%2B"))
    return files_df.filter(_has_subject()).select(
        "path",
        coalesce(decoded_id, encoded_id).alias("subject_id"),
        col("modificationTime").alias("modified_at"),
        lit(None).cast("binary").alias("content"),
        col("length").alias("size_bytes"),
    )
