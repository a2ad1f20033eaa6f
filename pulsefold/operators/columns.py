"""Helpers for row filtering, column projection and schema enforcement."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType, StructType


class SchemaMismatch(ValueError):
    """Raised when an expected column is missing or has the wrong type."""


def project_columns(
    df: DataFrame, drop: Sequence[str] = (), rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Drop and rename the specified columns."""
    return df.drop(*drop).withColumnsRenamed(dict(rename or {}))


def select_category(df: DataFrame, column: str, *categories: str) -> DataFrame:
    """Return the rows whose `column` exactly matches one of `categories`."""
    return df.filter(col(column).isin(*categories))


def filter_from_date(
    df: DataFrame, column: str, min_date: date | Column, inclusive: bool = True
) -> DataFrame:
    """Return the rows dated on or after `min_date`, or strictly after it if not `inclusive`."""
    date_col = col(column)
    return df.filter(date_col >= min_date if inclusive else date_col > min_date)


def fill_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with zero in the given numeric columns only."""
    return df.fillna(0, list(columns))


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on expensive `columns` so later filters do not recompute them.

    Spark inlines a projection's expressions into every filter pushed below it, but never pushes a
    filter below the generator that produces its columns. Other filters are still pushed down.
    """
    column_list = ", ".join(f"`{name}`" for name in columns)
    return df.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )


def ensure_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any missing `schema` columns, defaulting to 0 for numeric types and null otherwise."""
    existing_columns = set(df.columns)
    defaults = {
        field.name: lit(0 if isinstance(field.dataType, NumericType) else None).cast(
            field.dataType
        )
        for field in schema
        if field.name not in existing_columns
    }
    return df.withColumns(defaults)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast the columns of `df` to match `schema`.

    Raises:
        SchemaMismatch: A column is missing. `DataFrame.to` alone would fill it with nulls.
    """
    _require_columns(df, schema)
    return df.to(schema)


def check_schema(df: DataFrame, schema: StructType) -> None:
    """Raise `SchemaMismatch` unless `df` has every column in `schema` with the expected type."""
    _require_columns(df, schema)
    actual_types = dict(df.dtypes)
    type_errors = [
        f"{field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if type_errors:
        raise SchemaMismatch("; ".join(type_errors))


def _require_columns(df: DataFrame, schema: StructType) -> None:
    existing_columns = set(df.columns)
    missing_columns = [name for name in schema.names if name not in existing_columns]
    if missing_columns:
        raise SchemaMismatch(f"Missing columns: {', '.join(missing_columns)}")
