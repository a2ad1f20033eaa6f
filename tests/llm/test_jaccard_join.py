"""Tests for the Jaccard similarity join based on the token-group matrix."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pulsefold.llm import token_groups
from pulsefold.llm.jaccard_join import JaccardJoin, deduplicate_by_component
from tests.llm.brute_force import jaccard_components, shingles
from tests.llm.corpora import (
    documents,
    make_near_duplicate,
    sort_rows,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

# Low limits so small inputs exercise cluster splitting, common and hot tokens, and `max_groups`.
SMALL_LIMIT_OPTIONS = {
    "group_sets": 6,
    "bucket_tokens": 2000,
    "max_groups": 2,
    "hot_sets": 1,
}
COLUMNS = ("doc_id", "n_shingles", "component_id")


def make_mixed_rows() -> list[tuple]:
    rng = random.Random(0)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(40)]
    original, prefix, chain_text, long_text = (
        prose(rng, n_words) for n_words in (100, 60, 100, 80_000)
    )
    texts += [original] * 30 + [
        make_near_duplicate(rng, original, rng.randint(1, 4)) for _ in range(70)
    ]
    texts += [f"{prefix} {prose(rng, rng.randint(0, 25))}" for _ in range(60)]
    texts += [chain_text := make_near_duplicate(rng, chain_text, 2) for _ in range(20)]
    texts += [long_text, make_near_duplicate(rng, long_text, 500), long_text[:100_000]]
    texts += ["a b c d e f g", "a b c d e f g h", "a b c d e f g h i j k"]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "one two",
        "ONE\x0btwo ",
        "one two one",
        "É",
        "é",
        "x " * 50,
    ]
    rng.shuffle(texts)
    edge_cases = [
        (None, original),
        (None, "alone"),
        (None, None),
        *[(900, "twin row"), (901, "")] * 2,
    ]
    return [*enumerate(texts), *edge_cases, (900, "same id, other text")]


@pytest.mark.parametrize("tuning", [{}, SMALL_LIMIT_OPTIONS], ids=["default", "tight"])
def test_components_match_brute_force(spark, tuning):
    rows = make_mixed_rows()
    docs_df = with_conflicting_columns(
        documents(spark, rows), "set", "group", "n_shingles", "row", "row_id"
    )
    components_df = JaccardJoin(**tuning).components(docs_df).cache()
    expected = [row[:3] for row in jaccard_components(rows)]
    assert collect_sorted_tuples(components_df, *COLUMNS) == sort_rows(expected)

    deduplicated_df = deduplicate_by_component(docs_df, components_df)
    canonical_rows = {
        row
        for row, (doc_id, size, min_id) in zip(rows, expected)
        if size and doc_id == min_id
    }
    empty_rows = [row for row, (_, size, _) in zip(rows, expected) if not size]
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        [*canonical_rows, *empty_rows]
    )


def test_link_counts_match_brute_force(spark):
    rows = make_mixed_rows()
    components_df = JaccardJoin(**SMALL_LIMIT_OPTIONS).components(
        documents(spark, rows), count_links=True
    )
    assert collect_sorted_tuples(components_df, *COLUMNS, "n_links") == sort_rows(
        jaccard_components(rows)
    )


def test_matches_sets_with_only_common_tokens(spark):
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmnopqrstuvwx", 6))) for n in range(250)
    ]
    components_df = JaccardJoin(width=1, percent=70, **SMALL_LIMIT_OPTIONS).components(
        documents(spark, rows)
    )
    expected = [row[:3] for row in jaccard_components(rows, width=1, percent=70)]
    assert 150 < len({row[2] for row in expected}) < 240
    assert collect_sorted_tuples(components_df, *COLUMNS) == sort_rows(expected)


def test_large_cluster_probes_few_groups_per_document(spark):
    rng, probe_counts = random.Random(2), []

    class InstrumentedJaccardJoin(JaccardJoin):
        def _open(self, candidates_df):
            probe_counts.append(
                candidates_df.selectExpr("sum(size(targets))").first()[0]
            )
            return super()._open(candidates_df)

    original = prose(rng, 150)
    docs_df = documents(
        spark, [(n, make_near_duplicate(rng, original, 1)) for n in range(900)]
    )
    components_df = InstrumentedJaccardJoin(group_sets=10, max_groups=4).components(
        docs_df
    )
    assert set(collect_sorted_tuples(components_df, "component_id")) == {(0,)}
    assert sum(probe_counts) < 3 * 900


def test_matrix_computes_set_group_overlaps_excluding_self():
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefghijklmnop", k=12)) for _ in range(30)]
    groups = [n % 7 for n in range(30)]
    batch = pa.record_batch(
        [range(30), groups, [t.encode() for t in texts]], ["set", "group", "text"]
    )
    entries = pa.Table.from_batches(
        token_groups.matrix_entries(2, 3, np.uint64([]), [batch])
    )
    actual = Counter()
    for bucket in range(len(entries)):
        for row in token_groups.bucket_overlaps(
            7, entries.slice(bucket, 1)
        ).to_pylist():
            actual[row["set"], row["group"]] += row["overlap"]

    shingle_sets = [shingles(text, 2) for text in texts]
    expected = Counter()
    for set_id, shingle_set in enumerate(shingle_sets):
        for group in range(7):
            other_sets = [shingle_sets[n] for n in range(group, 30, 7) if n != set_id]
            expected[set_id, group] = len(shingle_set & frozenset().union(*other_sets))
    assert actual == +expected
