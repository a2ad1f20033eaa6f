"""Tests for balanced sampling across sources."""

import random
from collections import Counter

import numpy as np
import pytest

from pulsefold.llm.mixing import (
    LANDING_SIZE,
    apply_mix,
    assign_cyclic_weights,
    run_flight_phase,
    run_landing_phase,
    plan_mix,
)
from tests.llm.corpora import collect_sorted_tuples, with_conflicting_columns

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["a"] * 20 + ["hot"] * 900 + ["é"] * 150 + [None] * 150
    rows = [(n, "w " * rng.randint(0, 60), source) for n, source in enumerate(sources)]
    rows += [
        (-1, None, "hot"),
        (None, "no id", "hot"),
        *[(-2, "a\ttwin\nrow", "hot")] * 3,
    ]
    return spark.createDataFrame([*rows, (-3, "", "wordless")], SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def weights(spark):
    rows = [
        ("a", 3.0),
        ("hot", 2.0),
        ("hot", 2.0),
        ("é", 1.0),
        (None, 0.25),
        ("wordless", 1.0),
    ]
    return spark.createDataFrame(rows, "source string, weight double")


@pytest.fixture(scope="module")
def plan(docs, weights):
    conflicting_df = with_conflicting_columns(
        docs, "size", "chance", "target", "stratum", "fingerprint"
    )
    return plan_mix(
        conflicting_df, weights, share=1.2, max_repeats=2, block_docs=96
    ).cache()


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.sort(rng.integers(1, 50, 60))[::-1].astype(float)
    probabilities = rng.uniform(0.1, 0.9, 60)
    trials = np.array(
        [run_flight_phase(probabilities, sizes, rng) for _ in range(1500)]
    )
    assert np.allclose(trials @ sizes, probabilities @ sizes)
    assert np.allclose(trials.sum(axis=1), probabilities.sum())
    assert ((trials > 0) & (trials < 1)).sum(axis=1).max() <= LANDING_SIZE
    assert abs(trials.mean(axis=0) - probabilities).max() < 0.05


def test_equal_size_documents_yield_exact_sample_count():
    rng = np.random.default_rng(0)
    sizes = np.full(100, 7.0)
    assert (
        run_landing_phase(
            run_flight_phase(np.full(100, 0.37), sizes, rng), sizes, rng
        ).sum()
        == 37
    )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources_df = spark.createDataFrame(
        [(s,) for s in ["b", None, "𝔞", "Z", "", "ｚ", "b"]], "source string"
    )
    weight_by_source = dict(
        collect_sorted_tuples(assign_cyclic_weights(sources_df, (3, 1, 2)))
    )
    assert weight_by_source == {"": 3, "Z": 1, "b": 2, "ｚ": 3, "𝔞": 1, None: 2}


def test_excess_from_capped_sources_is_redistributed_by_weight(plan):
    sources = {row.source: row for row in plan.collect()}
    total_size = sum(row.source_size for row in sources.values())
    assert sum(row.target for row in sources.values()) == pytest.approx(
        1.2 * total_size
    )
    assert sources["a"].target == 2 * sources["a"].source_size
    assert sources["wordless"].target == 0
    assert sources["hot"].target == pytest.approx(4 * sources["é"].target)
    assert sources["é"].target == pytest.approx(4 * sources[None].target)


def test_word_and_document_counts_meet_targets_across_blocks(plan, docs):
    rows = plan.collect()
    assert len(rows) == docs.count()
    assert all(
        row.copies in (0, 1, 2) and row.taken == row.copies * row.size for row in rows
    )
    for source in ("a", "hot", "é", None):
        source_rows = [row for row in rows if row.source == source]
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 3
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            <= 4
        )


def test_mix_is_independent_of_partitioning(plan, docs, weights):
    repartitioned_plan = plan_mix(
        docs.repartition(5), weights, share=1.2, max_repeats=2, block_docs=96
    )
    assert collect_sorted_tuples(repartitioned_plan) == collect_sorted_tuples(plan)


def test_apply_mix_replicates_rows_as_planned(plan, docs):
    docs = with_conflicting_columns(docs, "key", "row", "total", "fingerprint")
    mixed_df = apply_mix(docs, plan)
    expected_counts = Counter(
        row.doc_id for row in plan.collect() for _ in range(row.copies)
    )
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_long_text_is_fully_counted_and_unweighted_source_is_not_sampled(
    spark, weights
):
    docs = spark.createDataFrame(
        [(1, "w\x0b" * 1_500_000, "a"), (2, "x\xa0y", "other")], SCHEMA
    )
    plan = plan_mix(docs, weights)
    assert collect_sorted_tuples(plan, "doc_id", "size", "copies") == [
        (1, 1_500_000, 1),
        (2, 1, 0),
    ]
