"""CSV files whose rows are globally sorted when the files are read in name order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id
from pyspark.sql.types import StructType

from pulsefold.operators.ranks import rank_values
from pulsefold.storage import materialize

# Use RFC 4180 quoting and preserve whitespace and line breaks in strings.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_ordered_csv(
    df: DataFrame, path: str, sort_cols: Sequence[str], mode: str = "errorifexists"
) -> None:
    """Sort by `sort_cols` in parallel and write one CSV file, with header, per range partition."""
    df.orderBy(*sort_cols).write.options(**_CSV_OPTIONS).csv(path, mode=mode)


def read_ordered_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ordered CSV files, adding a 1-based `line_number` to the data rows in file order.

    Each file is read in full by one task, which assigns its rows consecutive IDs. These are then
    offset by the row counts of the preceding files.
    """
    lines_df = materialize(
        spark.read.options(**_CSV_OPTIONS, mode="FAILFAST")
        .csv(path, schema=schema)
        .withColumns(
            {"file": col("_metadata.file_name"), "place": monotonically_increasing_id()}
        )
    )
    first_ids_df = lines_df.groupBy("file").agg(expr("min(place) AS first_place"))
    files_df = rank_values(lines_df, [], "file").join(first_ids_df, "file")
    return lines_df.join(
        files_df.selectExpr("file", "below - first_place + 1 AS shift"), "file"
    ).select(*schema.names, expr("place + shift AS line_number"))
