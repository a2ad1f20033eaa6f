"""Tests for suffix array construction and substring deduplication."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsefold.llm.substring_dedup import remove_repeated_spans
from pulsefold.llm.suffix_array import LyndonGroups, suffix_array
from tests.llm.brute_force import remove_duplicate_substrings
from tests.llm.corpora import (
    documents,
    make_near_duplicate,
    sort_rows,
    prose,
    with_conflicting_columns,
)

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=60).map(bytes)


def naive_suffix_array(text: bytes) -> list[int]:
    return sorted(range(len(text)), key=lambda start: text[start:])


def assert_matches_brute_force(spark, rows, min_length, **options):
    docs_df = with_conflicting_columns(
        documents(spark, rows), "row_id", "start", "spans", "kept", "family"
    )
    actual = remove_repeated_spans(docs_df, min_length, **options).collect()
    actual = [
        (r.doc_id, r.n_bytes, bytes(r.kept), list(map(tuple, r.removed)))
        for r in actual
    ]
    assert sort_rows(actual) == sort_rows(remove_duplicate_substrings(rows, min_length))


@settings(deadline=None, database=None, max_examples=200)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 4))
def test_suffix_array_matches_naive_sort(text, repeats):
    assert suffix_array(text * repeats).tolist() == naive_suffix_array(text * repeats)


def test_suffix_array_handles_long_repetitive_texts():
    previous, fibonacci = b"a", b"ab"
    while len(fibonacci) < 3000:
        previous, fibonacci = fibonacci, fibonacci + previous
    for text in (fibonacci, b"z" * 3000, prose(random.Random(0), 600).encode() * 2):
        assert suffix_array(text).tolist() == naive_suffix_array(text)


@settings(deadline=None, database=None)
@given(SMALL_ALPHABET_BYTES)
def test_first_phase_orders_suffixes_by_longest_lyndon_prefix(text):
    def get_lyndon_prefix(start: int) -> bytes:
        return text[
            start : next(
                end
                for end in range(start + 1, len(text) + 1)
                if text[end:] < text[start:]
            )
        ]

    groups = LyndonGroups(text)
    groups.refine()
    pairs = sorted(
        {
            (groups.group[start + 1], get_lyndon_prefix(start))
            for start in range(len(text))
        }
    )
    assert len({group for group, _ in pairs}) == len(pairs)
    assert [prefix for _, prefix in pairs] == sorted({prefix for _, prefix in pairs})


def test_handles_injected_duplicates_and_edge_case_rows(spark):
    rng = random.Random(1)
    passage = prose(rng, 60)
    original = prose(rng, 400)
    long_text = prose(rng, 60_000)
    min_span = passage.encode("ascii", "ignore").decode()[:200]
    short_span = "0123456789" * 10 + "x" * 99
    texts = [
        *(
            None,
            "",
            "tiny",
            "tiny",
            original,
            original,
            make_near_duplicate(rng, original, 4),
        ),
        *(f"{prose(rng, 50)} {passage} {prose(rng, 50)}" for _ in range(3)),
        *(
            f"A{min_span}B",
            f"C{min_span}D",
            f"E{short_span}F",
            f"G{short_span}H",
            min_span[:100],
            min_span[100:],
        ),
        *("a" * 200, "b" * 201, "cd" * 400, f"{prose(rng, 70)}|" * 2, "é" * 40_000),
        long_text + " " + long_text[32_700:33_000],
    ]
    duplicate_text = prose(rng, 80)
    rows = [
        *enumerate(texts),
        (None, duplicate_text + "!"),
        (None, passage),
        (50, duplicate_text),
        (50, duplicate_text),
    ]
    assert_matches_brute_force(spark, [*rows, (50, prose(rng, 80))], 200)


def test_handles_large_duplicate_groups_and_frequent_passage(spark):
    rng = random.Random(2)
    passage = prose(rng, 45)
    original = prose(rng, 150)
    texts = [original] * 100 + [
        make_near_duplicate(rng, original, 3) for _ in range(100)
    ]
    texts += [f"{prose(rng, 40)} {passage} {prose(rng, 40)}" for _ in range(150)]
    assert_matches_brute_force(spark, list(enumerate(texts)), 200, shard_bytes=4000)


@pytest.mark.parametrize("length", [2, 11])
def test_handles_dense_overlapping_repeats(spark, length):
    rng = random.Random(length)
    alphabet = "abc" if length > 2 else [chr(code) for code in range(33, 127)]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(300))) for _ in range(60)]
    assert_matches_brute_force(spark, list(enumerate(texts)), length)
