"""Store a tokenized corpus as directly addressable code (DAC) files, ordered by `doc_id`.

Each task attempt writes uniquely named files. Only files listed in the manifest, which Spark
commits as a Parquet table, belong to the store, so failed or retried tasks cannot corrupt it.
"""

import os
import uuid
from array import array
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr
from tokenizers import Tokenizer

from pulsefold.llm.addressable_codes import (
    DEFAULT_WIDTHS,
    TokenFile,
    check_widths,
    encode_file,
)
from pulsefold.llm.sharing import share
from pulsefold.llm.texts import batch_rows, chunked, text_bytes
from pulsefold.llm.words import (
    CASE_PRESERVING,
    WordCache,
    lengths_to_offsets,
    to_binary_array,
    split_words,
)
from pulsefold.sources import stored_files

_MANIFEST_SCHEMA = "name string, part int, start_in_part long, n_tokens long"

# Bucket positions and files into segments of this many tokens so the lookup is an equi-join.
_SEGMENT_SIZE = 1 << 20

_SEPARATOR = b" \x01 "
_WORDS_PER_CALL = 200


class TextEncoder:
    """Encode texts as token ids using a tokenizer file from the `tokenizers` library.

    Args:
        word_by_word: Encode each distinct word once and cache its ids, which is several times
            faster. Only valid for tokenizers that split on whitespace and discard it.
    """

    def __init__(self, tokenizer_file: str, end_id: int, word_by_word: bool = False):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end_id = end_id
        self._cache = WordCache() if word_by_word else None
        self._tokenizer = None

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with `end_id` after each text, and per-text token counts."""
        if self._cache is None:
            encoded = self._encode_each(texts)
            text_offsets = np.arange(len(texts) + 1)
            indices = text_offsets[:-1]
        else:
            words = split_words(texts, CASE_PRESERVING)
            unique_words, indices = words.distinct()
            encoded = self._cache.lookup(unique_words, self._encode_words)
            text_offsets = words.offsets
        id_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(list(map(len, encoded))) // 4,
            np.frombuffer(b"".join(encoded), np.uint32),
        ).take(indices)
        offsets = id_lists.offsets.to_numpy()[text_offsets]
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], self._end_id)
        return ids, np.diff(offsets) + 1

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Return each word's ids, tokenizing batches of words as one separator-delimited text."""
        separator_ids = np.frombuffer(self._encode_each([_SEPARATOR])[0], np.uint32)
        encoded = []
        for offset in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[offset : offset + _WORDS_PER_CALL]
            [joined] = self._encode_each([_SEPARATOR.join(chunk)])
            boundaries = (
                4
                * np.flatnonzero(
                    np.isin(np.frombuffer(joined, np.uint32), separator_ids)
                )
            ).tolist()
            if len(separator_ids) == 1 and len(boundaries) == len(chunk) - 1:
                encoded += [
                    joined[start + 4 : end]
                    for start, end in pairwise([-4, *boundaries, None])
                ]
            else:
                # Boundaries are ambiguous, e.g. a word contains the separator. Encode individually.
                encoded += self._encode_each(chunk)
        return encoded

    def _encode_each(self, texts: list[bytes]) -> list[bytes]:
        if self._tokenizer is None:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        encoded = []
        for chunk in chunked(texts, 1 << 14):
            decoded = [text.decode(errors="replace") for text in chunk]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            encoded += [array("I", encoding.ids).tobytes() for encoding in encodings]
        return encoded


class TokenStore:
    """Token files and their manifest in `folder`, which executors access through `pyarrow.fs`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def write(
        self,
        docs: DataFrame,
        encoder: TextEncoder,
        widths: Sequence[int] = DEFAULT_WIDTHS,
        file_text_bytes: int = 6 << 20,
    ) -> None:
        """Tokenize and write the full `text` of every row. The store must not already exist.

        Null or empty text is encoded as just the end id. Rows are not deduplicated: null ids
        sort first, and ties on id are ordered by text. Other columns are ignored, and an
        empty input produces a store with no token files.

        Args:
            widths: Number of token id bits stored at each DAC level.
            file_text_bytes: Target bytes of input text per file. Documents are never split.
        """
        check_widths(widths)
        broadcast_encoder = share(self._spark, encoder)
        write_files = partial(
            _write_files, self._folder, broadcast_encoder, widths, file_text_bytes
        )
        texts_df = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
        sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        sorted_df.mapInArrow(write_files, _MANIFEST_SCHEMA).write.parquet(
            f"{self._folder}/manifest"
        )

    def files(self) -> DataFrame:
        """Return each file's `name`, `n_tokens` and `start` offset in the corpus."""
        manifest = self._spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self._folder}/manifest"
        )
        # This unpartitioned window only processes one row per write task.
        part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
        part_sizes = manifest.groupBy("part").agg(F.sum("n_tokens").alias("size"))
        return manifest.join(
            part_sizes.withColumn("part_start", part_start), "part"
        ).selectExpr("name", "n_tokens", "part_start + start_in_part AS start")

    def read(self) -> DataFrame:
        """Read all documents as `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32)."""
        n_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            self.files()
            .repartition(n_partitions, "start")
            .mapInArrow(
                partial(_read_files, self._folder),
                "doc_id long, start long, n_tokens long, ids binary",
            )
        )

    def ids_at(self, positions: DataFrame) -> DataFrame:
        """Return `(position, token_id)` for each distinct `position` within the corpus bounds."""
        segments = expr(
            f"sequence(start div {_SEGMENT_SIZE}, (start + n_tokens) div {_SEGMENT_SIZE})"
        )
        unique_positions = positions.select(col("position").cast("long")).distinct()
        matched_df = (
            unique_positions.withColumn(
                "stretch", expr(f"position div {_SEGMENT_SIZE}")
            )
            .join(self.files().withColumn("stretch", explode(segments)), "stretch")
            .filter("position >= start AND position < start + n_tokens")
        )
        folder = self._folder

        def look_up_token_ids(rows: pa.Table) -> pa.Table:
            start = rows["start"][0].as_py()
            with _open(folder, rows["name"][0].as_py()) as file:
                tokens = TokenFile(file)
                ids = [
                    tokens[position - start]
                    for position in rows["position"].to_pylist()
                ]
            return pa.table(
                {"position": rows["position"], "token_id": pa.array(ids, pa.int64())}
            )

        return matched_df.groupBy("name").applyInArrow(
            look_up_token_ids, "position long, token_id long"
        )


def _write_files(
    folder: str,
    encoder: Broadcast,
    widths: Sequence[int],
    file_text_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, tokens_dir = stored_files.locate(f"{folder}/tokens")
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex
    start = 0
    file_chunks = chunked(
        batch_rows(batches, "doc_id", "text"), file_text_bytes, _row_bytes
    )
    for file_index, rows in enumerate(file_chunks):
        doc_ids, texts = zip(*rows)
        ids, counts = map(
            np.concatenate, zip(*map(encoder.value.encode, chunked(texts)))
        )
        name = f"{partition_id:06d}-{file_index:06d}-{attempt_id}.dac"
        fs.create_dir(tokens_dir)
        with fs.open_output_stream(f"{tokens_dir}/{name}") as file:
            file.write(encode_file(doc_ids, np.cumsum(counts), ids, widths))
        yield pa.record_batch(
            [[name], pa.array([partition_id], pa.int32()), [start], [len(ids)]],
            ["name", "part", "start_in_part", "n_tokens"],
        )
        start += len(ids)


def _row_bytes(row: tuple) -> int:
    return len(row[1]) + 32


def _open(folder: str, name: str) -> pa.NativeFile:
    fs, path = stored_files.locate(f"{folder}/tokens/{name}")
    return fs.open_input_file(path)


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for name, start in batch_rows(batches, "name", "start"):
        with _open(folder, name) as file:
            tokens = TokenFile(file)
            (doc_ids, ends), ids = tokens.documents(), tokens.all_ids()
        offsets = np.concatenate([[0], ends])
        yield pa.record_batch(
            [
                doc_ids,
                start + offsets[:-1],
                np.diff(offsets),
                to_binary_array(ids, offsets),
            ],
            ["doc_id", "start", "n_tokens", "ids"],
        )
