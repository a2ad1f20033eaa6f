"""Helpers for passing whole texts to vectorized Python code in chunks of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 21

# Names of the columns returned by `row_key`.
ROW_KEY = ["row_id", "row_tag"]


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def row_key() -> list[Column]:
    """Return a non-null composite key that distinguishes documents with null or duplicate ids."""
    return [
        coalesce(col("doc_id").cast("long"), xxhash64("text")).alias("row_id"),
        F.hash("text").alias("row_tag"),
    ]


def chunked(
    items: Iterable, max_size: int = CHUNK_BYTES, size: Callable = len
) -> Iterator[list]:
    """Yield lists of consecutive items with a total size of at most `max_size`.

    An oversized item gets its own chunk.
    """
    chunk, chunk_size = [], 0
    for item in items:
        item_size = size(item) + 1
        if chunk and chunk_size + item_size > max_size:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append(item)
        chunk_size += item_size
    if chunk:
        yield chunk


def batch_rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """Yield a tuple of `columns` for each row, converting from Arrow to Python in small slices."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            batch_slice = batch.slice(start, 256)
            yield from zip(*(batch_slice[name].to_pylist() for name in columns))


def map_texts(
    func: Callable[[list[bytes]], Sequence], schema_ddl: str, column: str = "text"
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, returning a struct matching `schema_ddl`.

    `func` takes a list of texts and returns one sequence per struct field.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def to_struct(columns: Sequence) -> pa.StructArray:
        arrays = [
            pa.array(values, field.type) for values, field in zip(columns, arrow_type)
        ]
        return pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

    @arrow_udf(schema)
    def map_texts_udf(texts: pa.Array) -> pa.Array:
        chunks = chunked(text.as_py() for text in texts)
        return pa.concat_arrays(
            [pa.array([], arrow_type), *(to_struct(func(c)) for c in chunks)]
        )

    return map_texts_udf(text_bytes(column))


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add the given fields of `struct` to `df` as columns, replacing any with the same name."""
    return df.withColumns({name: struct[name] for name in field_names})
