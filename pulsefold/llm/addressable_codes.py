"""File format that stores token ids as directly addressable codes (DACs).

The encoding follows Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to
variable-length codes" (2013). Each id is split into chunks, least significant first. Level 0 holds
the first chunk of every id, level 1 the second chunk of those that need one, and so on. Each level
has a continuation bitmap, whose rank directory gives an id's index in the next level. Random access
therefore takes a few small reads and does not decode neighbouring ids.

A file consists of the magic bytes, a 4-byte header length, a JSON header with the section offsets,
and the sections. All numbers are little-endian, and bits are packed least significant first.
"""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

MAGIC = b"PFDAC001"
DEFAULT_WIDTHS = (8, 4, 4, 8, 8)

# Number of bitmap bytes covered by each rank directory entry.
_BLOCK_BYTES = 64


def check_widths(widths: Sequence[int]) -> None:
    """Reject chunk widths that cross byte boundaries or cannot hold a 32-bit id."""
    if not set(widths) <= {1, 2, 4, 8} or sum(widths) < 32:
        raise ValueError(
            f"Chunk widths must be 1, 2, 4 or 8 and add up to 32 or more: {widths}"
        )


def encode_file(
    doc_ids: Sequence[int | None],
    end_offsets: np.ndarray,
    token_ids: np.ndarray,
    widths: Sequence[int] = DEFAULT_WIDTHS,
) -> bytes:
    """Encode uint32 `token_ids` as a DAC file. `end_offsets` marks where each document ends."""
    sections = {
        "doc_ids": np.array([doc_id or 0 for doc_id in doc_ids], "<i8"),
        "has_id": np.array([doc_id is not None for doc_id in doc_ids], "u1"),
        "ends": end_offsets.astype("<i8"),
    }
    levels = []
    for level, width in enumerate(widths):
        if not len(token_ids):
            break
        levels.append({"width": width, "count": len(token_ids)})
        has_next_chunk = token_ids >= (1 << width)
        bitmap = _pad_to_multiple(
            np.packbits(has_next_chunk, bitorder="little"), _BLOCK_BYTES
        )
        popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_BYTES).sum(axis=1)
        sections[f"chunks{level}"] = _pack(
            token_ids.astype(np.uint8) & ((1 << width) - 1), width
        )
        sections[f"bitmap{level}"] = bitmap
        sections[f"ranks{level}"] = (np.cumsum(popcounts) - popcounts).astype("<u4")
        token_ids = token_ids.compress(has_next_chunk) >> width

    section_index, offset = {}, 0
    for name, section in sections.items():
        section_index[name] = [offset, section.nbytes]
        offset += section.nbytes
    header = json.dumps({"levels": levels, "sections": section_index}).encode()
    body = [section.tobytes() for section in sections.values()]
    return b"".join([MAGIC, len(header).to_bytes(4, "little"), header, *body])


class TokenFile:
    """Reader for a seekable DAC file, supporting random access and bulk decoding."""

    def __init__(self, file: pa.NativeFile):
        preamble = file.read_at(len(MAGIC) + 4, 0)
        if not preamble.startswith(MAGIC):
            raise ValueError("Not a file of directly addressable token ids")
        header_size = int.from_bytes(preamble[len(MAGIC) :], "little")
        header = json.loads(file.read_at(header_size, len(preamble)))
        self._file = file
        self._body = len(preamble) + header_size
        self._levels = header["levels"]
        self._sections = header["sections"]

    def __len__(self) -> int:
        return self._levels[0]["count"] if self._levels else 0

    def __getitem__(self, place: int) -> int:
        """Return the token id at index `place`, using rank queries to traverse the levels."""
        if not 0 <= place < len(self):
            raise IndexError(place)
        value = shift = 0
        for level, metadata in enumerate(self._levels):
            width = metadata["width"]
            byte, bit = divmod(place * width, 8)
            value |= (
                self._number(f"chunks{level}", byte, 1) >> bit & ((1 << width) - 1)
            ) << shift
            shift += width
            block, bit = divmod(place, 8 * _BLOCK_BYTES)
            bits = self._number(f"bitmap{level}", block, _BLOCK_BYTES)
            if not bits >> bit & 1:
                break
            place = (
                self._number(f"ranks{level}", block, 4)
                + (bits & ((1 << bit) - 1)).bit_count()
            )
        return value

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and the end offset of each document's tokens."""
        doc_ids = pa.array(
            self._section("doc_ids", "<i8"), mask=self._section("has_id") == 0
        )
        return doc_ids, self._section("ends", "<i8")

    def all_ids(self) -> np.ndarray:
        """Decode all token ids, working from the last level to the first."""
        high_bits = np.zeros(0, "<u4")
        for level, metadata in reversed(list(enumerate(self._levels))):
            width = metadata["width"]
            count = metadata["count"]
            ids = _unpack(self._section(f"chunks{level}"), width)[:count].astype("<u4")
            has_next_chunk = np.unpackbits(
                self._section(f"bitmap{level}"), bitorder="little"
            )
            ids[np.flatnonzero(has_next_chunk.view(bool))] |= high_bits << width
            high_bits = ids
        return high_bits

    def _section(self, name: str, dtype: str = "u1") -> np.ndarray:
        offset, size = self._sections[name]
        return np.frombuffer(self._file.read_at(size, self._body + offset), dtype)

    def _number(self, section: str, index: int, size: int) -> int:
        offset = self._body + self._sections[section][0] + index * size
        return int.from_bytes(self._file.read_at(size, offset), "little")


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    chunks_per_byte = 8 // width
    chunks = _pad_to_multiple(chunks, chunks_per_byte)
    return sum(
        chunks[i::chunks_per_byte] << (i * width) for i in range(chunks_per_byte)
    )


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    chunks = [packed >> shift & ((1 << width) - 1) for shift in range(0, 8, width)]
    return np.stack(chunks, axis=1).ravel()
