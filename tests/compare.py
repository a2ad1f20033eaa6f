"""Helpers for order-insensitive result comparison and for running reference SQL queries."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pulsefold.queries import sql
from pulsefold.schemas import INPUT_TABLES

Result = DataFrame | pa.Table


def run_sql(statement: str, data_dir: str, **table_overrides: pa.Table) -> pa.Table:
    """Run DuckDB SQL against the tables in `data_dir`, with optional per-table overrides."""
    with duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        for name in INPUT_TABLES:
            if name in table_overrides:
                connection.register(name, table_overrides[name])
            else:
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_reference_query(
    name: str, data_dir: str, **table_overrides: pa.Table
) -> pa.Table:
    """Run the stored reference query `name` and return its result."""
    return run_sql(sql.statement(name), data_dir, **table_overrides)


def rows(result: Result, *columns: str) -> list[tuple]:
    """Return sorted row tuples of `columns` (default: all), with timestamps as naive UTC."""
    table = _table(result)
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted((_normalize_value(row) for row in zip(*values)), key=_sort_key)


def assert_tables_equal(actual: Result, wanted: Result) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual, wanted = _table(actual), _table(wanted)
    assert _get_column_types(actual) == _get_column_types(wanted)
    if not _are_identical(actual, wanted):
        assert_rows_equal(actual, rows(wanted))


def assert_rows_equal(actual: Result, wanted: Iterable[tuple]) -> None:
    """Assert that rows match, ignoring order and comparing floats with a tolerance."""
    found = rows(actual)
    wanted = sorted(map(_normalize_value, wanted), key=_sort_key)
    for found_row, wanted_row in zip(found, wanted):
        is_match = len(found_row) == len(wanted_row) and all(
            map(_is_close, found_row, wanted_row)
        )
        assert is_match, f"found {found_row}, wanted {wanted_row}"
    assert len(found) == len(wanted), f"found {len(found)} rows, wanted {len(wanted)}"


def _table(result: Result) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(column_type: pa.DataType) -> str:
        if pa.types.is_timestamp(column_type):
            return "timestamp"
        return "list" if pa.types.is_list(column_type) else str(column_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _are_identical(actual: pa.Table, wanted: pa.Table) -> bool:
    """Check exact equality as a fast path for the common case of tables without nested columns."""
    if any(pa.types.is_nested(column_type) for column_type in actual.schema.types):
        return False
    sort_keys = [(name, "ascending") for name in actual.column_names]
    return (
        actual.cast(wanted.schema).sort_by(sort_keys).equals(wanted.sort_by(sort_keys))
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, Mapping):
        return _normalize_value(tuple(value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_numeric = [repr(value) for value in row if not isinstance(value, int | float)]
    return non_numeric, [
        round(value, 6) for value in row if isinstance(value, int | float)
    ]


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, int | float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
