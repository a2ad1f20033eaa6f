"""Tests for detecting benchmark n-grams in documents."""

import random

import numpy as np
import pytest

from pulsefold.llm.decontamination import WuManber, find_contamination
from tests.llm.brute_force import contamination
from tests.llm.corpora import (
    documents,
    sort_rows,
    get_physical_plan,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def assert_matches_brute_force(spark, rows, items, window=10, **options):
    benchmark_df = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_words", "item_id", "item_ids"
    )
    result_df = find_contamination(docs_df, benchmark_df, window, **options)
    expected = sort_rows(contamination(rows, items, window))
    assert (
        collect_sorted_tuples(result_df, "doc_id", "n_words", "hit_words", "item_ids")
        == expected
    )
    return result_df


def test_detects_injected_contamination_and_handles_edge_cases(spark):
    rng = random.Random(0)
    long_item = prose(rng, 30)
    short_item = prose(rng, 10)
    null_id_item = prose(rng, 12)
    items = [
        (2, long_item),
        (10, short_item),
        (10, short_item),
        (9, short_item),
        (None, null_id_item),
        (3, None),
    ]
    items += [(4, "?!"), (5, "Solitary"), (6, "two words")]
    words = long_item.split()
    texts = [
        *(
            None,
            "",
            "...",
            "solitary",
            "a SOLITARY, two_words",
            "two",
            "words",
            null_id_item,
        ),
        *(
            " ".join(words[:9]),
            " ".join(words[9:18]),
            " ".join(words[5:15]),
            " -\n".join(words),
        ),
        f"{prose(rng, 500_000)} {short_item} {long_item}",
    ]
    result_df = assert_matches_brute_force(
        spark, [*enumerate(texts), (None, long_item), (None, long_item)], items
    )
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "pass_bytes", [1 << 20, 500], ids=["one pass", "several passes"]
)
def test_dense_overlapping_windows(spark, pass_bytes):
    rng = random.Random(1)

    def make_text(min_words: int, max_words: int) -> str:
        return " ".join(rng.choices("abcde", k=rng.randint(min_words, max_words)))

    items = [(n, make_text(3, 12)) for n in range(40)]
    assert_matches_brute_force(
        spark,
        [(n, make_text(0, 700)) for n in range(40)],
        items,
        5,
        pass_bytes=pass_bytes,
    )


def test_empty_benchmark_produces_no_matches(spark):
    assert_matches_brute_force(spark, [(1, "some words")], [])


def test_shift_table_skips_most_positions():
    rng = np.random.default_rng(0)
    patterns = rng.integers(0, 5000, (200, 10)).astype(np.uint32)
    symbols = rng.integers(0, 5000, 100_000).astype(np.uint32)
    symbols[251:261] = patterns[7]
    matcher = WuManber(patterns, np.arange(200))
    starts, pattern_ids = matcher.find(symbols)
    assert (starts.tolist(), matcher.sources_of(pattern_ids).tolist()) == ([251], [7])
    assert len(matcher.unskippable_starts(symbols)) < 1000
