"""List and read files on shared storage inside a task, without loading them fully into memory."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator

import pyarrow.fs

_REQUEST_BYTES = 1 << 22
_LISTING_SCHEMA = pyarrow.schema(
    {
        "path": pyarrow.string(),
        "modificationTime": pyarrow.timestamp("us", "UTC"),
        "length": pyarrow.int64(),
        "is_folder": pyarrow.bool_(),
    }
)

_filesystem_cache: dict[str, tuple[pyarrow.fs.FileSystem, str]] = {}


class StorageError(Exception):
    """A storage failure rather than a corrupt file; the task must fail and be retried.

    Not a subclass of `OSError`, which `zipfile` would report as a corrupt archive.
    """


class StoredFile(io.BufferedReader):
    """A seekable, buffered reader that fetches a file in large requests."""

    def __init__(self, path: str):
        self.path = path
        try:
            fs, location = locate(path)
            super().__init__(fs.open_input_file(location), _REQUEST_BYTES)
        except (OSError, pyarrow.ArrowException) as error:
            raise StorageError(f"Cannot open {path}") from error

    def read(self, size: int | None = -1) -> bytes:
        try:
            return super().read(size)
        except (OSError, pyarrow.ArrowException) as error:
            if self.tell() > self.raw.size():
                # A corrupt archive can contain offsets past the end of the file.
                return b""
            raise StorageError(f"Cannot read {self.path}") from error


def list_folders(
    batches: Iterator[pyarrow.RecordBatch], recursive: bool
) -> Iterator[pyarrow.RecordBatch]:
    """Yield a batch of entries for each folder in the `path` column."""
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, location = locate(folder)
        entries = fs.get_file_info(
            pyarrow.fs.FileSelector(location, recursive=recursive)
        )
        columns = [
            [
                folder.rstrip("/") + entry.path.removeprefix(location.rstrip("/"))
                for entry in entries
            ],
            [entry.mtime for entry in entries],
            [entry.size for entry in entries],
            [entry.type == pyarrow.fs.FileType.Directory for entry in entries],
        ]
        yield pyarrow.record_batch(columns, schema=_LISTING_SCHEMA)


def locate(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark path, which is not URL-encoded, to an Arrow file system and location."""
    remote_match = re.fullmatch(r"(?!file:)(\w+)://([^/]*)(/.*)", path, re.DOTALL)
    if not remote_match:
        return pyarrow.fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path)
    scheme, authority, location = remote_match.groups()
    root = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    if root not in _filesystem_cache:
        _filesystem_cache[root] = pyarrow.fs.FileSystem.from_uri(root)
    fs, base = _filesystem_cache[root]
    return fs, base.rstrip("/") + location
