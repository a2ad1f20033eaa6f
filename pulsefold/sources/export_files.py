"""Executor-side export parsing: unzip an export and stream its XML in chunks.

This is the only Python code that processes data between an export and the output tables. Spark's
built-in XML reader cannot open a ZIP, and would also return records nested inside other elements.
"""

from __future__ import annotations

import io
import lzma
import re
import zipfile
import zlib
from collections import Counter, deque
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from itertools import islice
from typing import IO, NamedTuple
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa

from pulsefold.sources.stored_files import StoredFile

_CHUNK_BYTES = 1 << 16
_ROWS_PER_BATCH = 10_000
_XML_ESCAPE_PATTERN = re.compile('[&<>"\t\r\n]')

# Exceptions that zipfile, its decompressors and the XML parser raise on corrupt input.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    expat.ExpatError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# XML attributes to extract, in the field order of the declared schemas.
_RECORD_ATTRIBUTES = (
    "type",
    "sourceName",
    "sourceVersion",
    "unit",
    "value",
    "startDate",
    "endDate",
)
_WORKOUT_ATTRIBUTES = (
    "workoutActivityType",
    "duration",
    "durationUnit",
    "startDate",
    "endDate",
)
_CORRELATION_ATTRIBUTES = ("type", "sourceName", "endDate")
_STATISTIC_ATTRIBUTES = ("type", "sum", "unit")
_METADATA_ATTRIBUTES = ("key", "value")


class ParseResult(NamedTuple):
    """The outcome of parsing a file: `ok`, `bad_zip`, `missing_member` or `bad_xml`."""

    status: str
    detail: str | None = None
    record_count: int | None = None
    workout_count: int | None = None


class Export:
    """An export file, read from `content`, or from `path` if `content` is None.

    `member` names the XML document inside the ZIP; None means that the file is plain XML.
    """

    def __init__(self, path: str, content: bytes | None, member: str | None):
        self.path = path
        self.content = content
        self.member = member
        self.verdict: ParseResult | None = None

    def elements(
        self, child_tags_by_parent: Mapping[str, Collection[str]] | None = None
    ) -> Iterator[ElementTree.Element]:
        """Yield the root's direct children in order, stopping at the first parse error.

        After iteration, `verdict` holds the parse result. The file is opened and parsed once.

        Args:
            child_tags_by_parent: For each tag, the tags of the direct children the caller needs.
                Everything else may be pruned during parsing so that it does not accumulate in
                memory. None keeps every element intact, including its text.
        """
        error_status, tag_counts = "bad_zip", Counter()
        try:
            with self._open() as source:
                if self.member and self.member not in source.namelist():
                    self.verdict = ParseResult(
                        "missing_member", f"No member {self.member}"
                    )
                    return
                error_status = "bad_xml"
                document = source.open(self.member) if self.member else source
                for completed in _iter_top_level_elements(
                    document, child_tags_by_parent
                ):
                    tag_counts.update([element.tag for element in completed])
                    yield from completed
        except _CORRUPT_FILE_ERRORS as error:
            self.verdict = ParseResult(error_status, f"{type(error).__name__}: {error}")
        else:
            self.verdict = ParseResult(
                "ok", None, tag_counts["Record"], tag_counts["Workout"]
            )

    def check(self) -> ParseResult:
        """Parse the whole document, discarding its elements, and return the parse result."""
        deque(self.elements({}), maxlen=0)
        return self.verdict

    @contextmanager
    def _open(self) -> Iterator[zipfile.ZipFile | IO[bytes]]:
        with (
            StoredFile(self.path) if self.content is None else io.BytesIO(self.content)
        ) as file:
            yield zipfile.ZipFile(file) if self.member else file


def _iter_top_level_elements(
    document: IO[bytes], child_tags_by_parent: Mapping[str, Collection[str]] | None
) -> Iterator[list[ElementTree.Element]]:
    """Yield lists of the root's completed children as the document is parsed in chunks."""
    builder = ElementTree.TreeBuilder()
    wrapper = builder.start("document", {})
    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    if child_tags_by_parent is None:
        parser.buffer_text, parser.CharacterDataHandler = True, builder.data
    retained_count = 0
    while chunk := document.read(_CHUNK_BYTES):
        parser.Parse(chunk, False)
        for root in wrapper:
            # The last child may still be open.
            if completed := root[:-1]:
                del root[:-1]
                retained_count = 0
                yield completed
            if len(root) and child_tags_by_parent is not None:
                retained_count = _prune_descendants(
                    root[0], child_tags_by_parent.get(root[0].tag, ()), retained_count
                )
    parser.Parse(b"", True)
    yield wrapper[0][:]


def _prune_descendants(
    element: ElementTree.Element, child_tags: Collection[str], retained_count: int
) -> int:
    """Prune an open element's completed descendants, except direct children in `child_tags`.

    Return the number of completed children retained so far, which the next call can skip.
    """
    retained_children = [
        child for child in element[retained_count:-1] if child.tag in child_tags
    ]
    for child in retained_children:
        del child[:]
    element[retained_count:-1] = retained_children
    while len(element):
        element = element[-1]
        del element[:-1]
    return retained_count + len(retained_children)


def verdict_rows(export: Export) -> Iterator[tuple]:
    """Yield a single `(verdict,)` row with the export's parse result."""
    yield (export.check(),)


def health_rows(export: Export) -> Iterator[tuple]:
    """Yield `(verdict, record, workout)` rows with one field set, ending with the parse result."""
    for element in export.elements({"Workout": ("WorkoutStatistics", "MetadataEntry")}):
        if element.tag == "Record":
            yield None, _get_attributes(element, _RECORD_ATTRIBUTES), None
        elif element.tag == "Workout":
            statistics = _get_child_attributes(
                element, "WorkoutStatistics", _STATISTIC_ATTRIBUTES
            )
            metadata = _get_child_attributes(
                element, "MetadataEntry", _METADATA_ATTRIBUTES
            )
            yield None, None, (
                *_get_attributes(element, _WORKOUT_ATTRIBUTES),
                statistics,
                metadata,
            )
    yield export.verdict, None, None


def correlation_rows(export: Export) -> Iterator[tuple]:
    """Yield `(verdict, correlation)` rows with one field set, ending with the parse result."""
    for element in export.elements({"Correlation": ("Record",)}):
        if element.tag == "Correlation":
            yield None, (
                *_get_attributes(element, _CORRELATION_ATTRIBUTES),
                _get_child_attributes(element, "Record", _RECORD_ATTRIBUTES),
            )
    yield export.verdict, None


def element_rows(export: Export) -> Iterator[tuple]:
    """Yield `(verdict, element)` rows with one field set, ending with the parse result."""
    for number, element in enumerate(export.elements(), start=1):
        yield None, (
            number,
            element.tag,
            len(element.attrib),
            len(element),
            _serialize_element(element),
        )
    yield export.verdict, None


def read_batches(
    batches: Iterator[pa.RecordBatch],
    rows_of: Callable[[Export], Iterator[tuple]],
    row_schema: pa.Schema,
    member: str | None,
) -> Iterator[pa.RecordBatch]:
    """Parse batches of files into bounded batches of rows, with the file metadata columns first."""
    row_type = pa.struct(row_schema)
    for files in batches:
        file_metadata = files.drop_columns("content")
        indexed_rows = (
            (index, row)
            for index, (path, content) in enumerate(
                zip(files["path"], files["content"])
            )
            for row in rows_of(Export(path.as_py(), content.as_py(), member))
        )
        while batch := list(islice(indexed_rows, _ROWS_PER_BATCH)):
            indices, rows = zip(*batch)
            columns = (
                file_metadata.take(pa.array(indices)).columns
                + pa.array(rows, row_type).flatten()
            )
            yield pa.RecordBatch.from_arrays(
                columns, file_metadata.schema.names + row_schema.names
            )


def _serialize_element(element: ElementTree.Element) -> str:
    # Twice as fast as ElementTree.tostring, and deep nesting cannot overflow the call stack.
    fragments, stack = [], [element]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            fragments.append(item)
            continue
        attributes = "".join(
            [f' {name}="{_escape_xml(value)}"' for name, value in item.items()]
        )
        if not len(item) and not item.text:
            fragments.append(f"<{item.tag}{attributes}/>")
            continue
        fragments.append(f"<{item.tag}{attributes}>{_serialize_text(item.text)}")
        stack.append(f"</{item.tag}>")
        for child in reversed(item):
            stack += [_serialize_text(child.tail), child]
    return "".join(fragments)


def _serialize_text(text: str | None) -> str:
    return _escape_xml(text) if text and text.strip(" \t\r\n") else ""


def _escape_xml(text: str) -> str:
    return _XML_ESCAPE_PATTERN.sub(lambda match: f"&#{ord(match[0])};", text)


def _get_attributes(element: ElementTree.Element, names: tuple[str, ...]) -> tuple:
    return tuple(map(element.get, names))


def _get_child_attributes(
    element: ElementTree.Element, tag: str, names: tuple[str, ...]
) -> list[tuple]:
    return [_get_attributes(child, names) for child in element if child.tag == tag]
