"""Select, validate and unpack export files.

Each file is a row of `path`, `subject_id`, `modified_at` and `content`. Files come from a table
that holds their bytes, or from a drop folder, where `content` is null and each task streams its
files from storage.

Each file is parsed once. Corruption may only be detected at the end of a file, so its rows are
written as they are parsed, followed by its parse result in `verdict`. Rows from corrupt files are
filtered out on read.
"""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, length, lit, substring_index, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from pulsefold.operators.bloom import might_match
from pulsefold.schemas import INT, LONG, RECORD_TEXT, STRING, WORKOUT_TEXT, struct_of
from pulsefold.sources import export_files, stored_files
from pulsefold.storage import make_unique_path, store
from pulsefold.vocabulary import EXPORT_MEMBER, EXPORT_PREFIX, EXPORT_SUFFIX

# Pickle the task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(export_files)
cloudpickle.register_pickle_by_value(stored_files)

Materializer = Callable[[DataFrame], DataFrame]

_TASKS_PER_CORE = 2

_PARSE_RESULT_SCHEMA = struct_of(
    status=STRING, detail=STRING, record_count=LONG, workout_count=LONG
)
_CORRELATION_SCHEMA = struct_of(
    type=STRING, source_name=STRING, end_date=STRING, records=ArrayType(RECORD_TEXT)
)
_ELEMENT_SCHEMA = struct_of(
    element_number=LONG, tag=STRING, attribute_count=INT, child_count=INT, xml=STRING
)


def keep_in_shared_folder(unpacked: DataFrame) -> DataFrame:
    """Write unpacked rows to the shared folder for intermediate results and read them back."""
    return store(unpacked, make_unique_path(unpacked.sparkSession, "unpacked"))


def is_export(path: Column) -> Column:
    """Check whether the file name matches the export archive pattern (case-sensitive)."""
    name = substring_index(path, "/", -1)
    return name.startswith(EXPORT_PREFIX) & name.endswith(EXPORT_SUFFIX)


def latest_exports(files: DataFrame) -> DataFrame:
    """Return each subject's latest export by `modified_at`, then `path`, with a `candidates` count.

    Only the file listing is read, so the selected export may be corrupt.
    """
    return (
        files.where(is_export(col("path")))
        .groupBy("subject_id")
        .agg(
            expr("max(struct(modified_at, path)) AS newest"),
            expr("count(*) AS candidates"),
        )
        .select("subject_id", "newest.path", "newest.modified_at", "candidates")
    )


def validate_archives(files: DataFrame) -> DataFrame:
    """Return one row per file with its `status`, size and, if it is readable, element counts.

    Files that are not named like an export are marked `ignored` without being opened.
    """
    if "size_bytes" not in files.columns:
        files = files.withColumn("size_bytes", length("content").cast("long"))
    is_export_file = is_export(col("path"))
    masked_files = files.withColumn(
        "content", when(is_export_file, col("content")).otherwise(lit(b""))
    )
    return _unpack(masked_files, None, export_files.verdict_rows).select(
        "path",
        "subject_id",
        "modified_at",
        when(is_export_file, col("verdict.status"))
        .otherwise("ignored")
        .alias("status"),
        when(is_export_file, col("verdict.detail")).alias("detail"),
        "size_bytes",
        "verdict.record_count",
        "verdict.workout_count",
    )


def read_export_archives(
    files: DataFrame, keep: Materializer = keep_in_shared_folder
) -> DataFrame:
    """Unpack all exports into a row per top-level `element`, and a `verdict` row per file."""
    exports = files.where(is_export(col("path")))
    return drop_corrupt_file_rows(
        keep(_unpack(exports, None, export_files.element_rows, element=_ELEMENT_SCHEMA))
    )


def extract_exports(
    files: DataFrame,
    selected_files: DataFrame | None = None,
    keep: Materializer = keep_in_shared_folder,
    zipped: bool = True,
) -> DataFrame:
    """Unpack files into a row per `record`, a row per `workout` and a `verdict` row per file.

    Args:
        files: The candidate files.
        selected_files: One row per `path` to open; None opens all files. Columns that are not
            already in `files` are added to each of the file's output rows.
        keep: Materializes the rows by writing them to storage and reading them back.
        zipped: False for exports that are already plain XML.
    """
    member = EXPORT_MEMBER if zipped else None
    column_schemas = {"record": RECORD_TEXT, "workout": WORKOUT_TEXT}
    return drop_corrupt_file_rows(
        keep(
            _unpack(
                files,
                selected_files,
                export_files.health_rows,
                member,
                **column_schemas,
            )
        )
    )


def scan_correlations(
    files: DataFrame,
    selected_files: DataFrame | None = None,
    keep: Materializer = keep_in_shared_folder,
) -> DataFrame:
    """Return groups of `records` measured together, such as systolic and diastolic pressure."""
    unpacked = _unpack(
        files,
        selected_files,
        export_files.correlation_rows,
        correlation=_CORRELATION_SCHEMA,
    )
    correlations = drop_corrupt_file_rows(keep(unpacked)).where(
        "correlation IS NOT NULL"
    )
    return correlations.select("subject_id", "correlation.*")


def drop_corrupt_file_rows(unpacked: DataFrame) -> DataFrame:
    """Drop the partial output of files that failed to parse, keeping their `verdict` rows."""
    corrupt_paths = unpacked.where("verdict.status = 'bad_xml'").selectExpr(
        "path AS broken_path"
    )
    return unpacked.join(
        corrupt_paths, expr("path = broken_path AND verdict IS NULL"), "left_anti"
    )


def scan_records(extracted: DataFrame) -> DataFrame:
    """Select the raw records from the output of `extract_exports`."""
    return extracted.where("record IS NOT NULL").select("subject_id", "record.*")


def scan_workouts(extracted: DataFrame) -> DataFrame:
    """Select the raw workouts from the output of `extract_exports`."""
    return extracted.where("workout IS NOT NULL").select("subject_id", "workout.*")


def readable(unpacked: DataFrame) -> DataFrame:
    """Return the files whose parse status is `ok`."""
    return unpacked.where("verdict.status = 'ok'").select(
        "path", "subject_id", "modified_at"
    )


def get_corrupt_files(unpacked: DataFrame) -> DataFrame:
    """Return the files that failed to parse, with their `status` and the error in `detail`."""
    return unpacked.where("verdict.status != 'ok'").select(
        "path", "subject_id", "modified_at", "verdict.status", "verdict.detail"
    )


def _unpack(
    files: DataFrame,
    selected_files: DataFrame | None,
    rows_of: Callable[[export_files.Export], Iterator[tuple]],
    member: str | None = EXPORT_MEMBER,
    **column_schemas: StructType,
) -> DataFrame:
    # Parsing costs far more than the compressed size suggests, so spread files across all cores.
    # A scan with enough partitions needs no repartitioning. Superseded archives are dropped before
    # the shuffle, and the exact join with the selected files reuses its partitioning.
    num_partitions = files.rdd.getNumPartitions()
    num_tasks = max(
        num_partitions,
        _TASKS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism,
    )
    if selected_files is not None:
        selected_files = selected_files.select(
            "path",
            *(name for name in selected_files.columns if name not in files.columns),
        )
        files = (
            might_match(files, selected_files, ["path"])
            .repartition(num_tasks, "path")
            .join(selected_files, "path")
        )
    elif num_partitions < num_tasks:
        files = files.repartition(num_tasks, "path")

    row_schema = struct_of(verdict=_PARSE_RESULT_SCHEMA, **column_schemas)
    parse_batches = partial(
        export_files.read_batches,
        rows_of=rows_of,
        row_schema=to_arrow_schema(row_schema),
        member=member,
    )
    schema = struct_of(files.drop("content").schema, row_schema)
    return files.mapInArrow(parse_batches, schema)
