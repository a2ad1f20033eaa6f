"""Tests for token files encoded with directly addressable codes (DACs)."""

import os
import random
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pulsefold.llm.addressable_codes import (
    DEFAULT_WIDTHS,
    TokenFile,
    check_widths,
    encode_file,
)
from pulsefold.llm.token_store import TextEncoder, TokenStore
from tests.llm.corpora import (
    documents,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's <|endoftext|> ΟΔΟΣ İ",
    "e\u0301 \u0301a\xa0b\x1cc\x85d 12 😀\0",
]
EDGE_CASE_TEXTS += ["\x01 a\x01 \x01b"]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_token_ids(ids, widths=DEFAULT_WIDTHS) -> bytes:
    return encode_file([1], np.array([len(ids)]), np.array(ids, np.uint32), widths)


@settings(deadline=None, database=None)
@given(
    st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1))),
    st.sampled_from([DEFAULT_WIDTHS, (8,) * 4, (1, 2, 1, 4, 8, 8, 8)]),
)
def test_token_ids_round_trip_in_bulk_and_individually(ids, widths):
    token_file = TokenFile(pa.BufferReader(encode_token_ids(ids, widths)))
    assert token_file.all_ids().tolist() == list(token_file) == ids


def test_random_access_reads_few_bytes_per_token():
    ids = np.random.default_rng(0).zipf(1.3, 300_000) % 60_000
    content, read_sizes = encode_token_ids(ids), []

    class RecordingReader:
        def read_at(self, size, offset):
            read_sizes.append(size)
            return content[offset : offset + size]

    token_file = TokenFile(RecordingReader())
    for position in range(0, len(ids), 997):
        read_sizes.clear()
        assert token_file[position] == ids[position] and sum(read_sizes) < 250
    assert len(content) < 1.5 * len(ids)


def test_rejects_invalid_widths_and_unknown_file_format():
    for widths in [(8, 8), (8, 8, 8, 5, 3)]:
        with pytest.raises(ValueError):
            check_widths(widths)
    with pytest.raises(ValueError):
        TokenFile(pa.BufferReader(b"something else entirely"))


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_stored_ids_match_tokenizer_output_in_order(
    spark, tmp_path, name, word_by_word
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 60_000),
        *(prose(rng, rng.randrange(90)) for _ in range(150)),
    ]
    rows = [
        (None, "no id"),
        (-5, "a twin"),
        (-5, "a twin"),
        (-5, "other"),
        *enumerate(texts),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rng.sample(rows, len(rows))), "start", "ids", "name"
    )
    store = TokenStore(spark, str(tmp_path / "a store"))
    store.write(
        docs_df,
        TextEncoder(get_tokenizer_path(name), 1, word_by_word),
        file_text_bytes=5000,
    )
    # Simulate an orphaned file from a failed task attempt.
    tokens_dir = Path(tmp_path, "a store", "tokens")
    shutil.copy(next(tokens_dir.iterdir()), tokens_dir / "000000-000000-lost.dac")

    tokenizer, corpus_ids, expected = (
        Tokenizer.from_file(get_tokenizer_path(name)),
        [],
        [],
    )
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append(
            (doc_id, len(corpus_ids), len(ids), np.array(ids, "<u4").tobytes())
        )
        corpus_ids += ids
    assert store.files().count() > 5
    assert [tuple(row) for row in store.read().orderBy("start").collect()] == expected

    positions = [0, len(corpus_ids) - 1, *rng.sample(range(len(corpus_ids)), 200)]
    positions_df = spark.createDataFrame(
        [(p,) for p in [*positions, -1, len(corpus_ids), None]], "position long"
    )
    assert dict(collect_sorted_tuples(store.ids_at(positions_df))) == {
        p: corpus_ids[p] for p in positions
    }
