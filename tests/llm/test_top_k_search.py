"""Tests for exact top-k search using Voronoi partitioning."""

import random

import pytest

from pulsefold.llm.top_k_search import quantize, route_to_tasks, top_inner_products
from tests.llm.brute_force import top_k_by_dot_product
from tests.llm.corpora import sort_rows, collect_sorted_tuples, with_conflicting_columns

SMALL_BLOCK_OPTIONS = {"max_pivots": 32, "block_queries": 8, "block_candidates": 100}


def table(spark, rows):
    return spark.createDataFrame(rows, "id long, vector array<long>").coalesce(2)


def clustered(count: int) -> list[tuple]:
    rng = random.Random(0)
    centroids = [
        [1000 * (axis == cluster) for axis in range(8)] for cluster in range(8)
    ]
    return [
        (n, [x or rng.randint(-20, 20) for x in rng.choice(centroids)])
        for n in range(count)
    ]


def scattered(count: int) -> list[tuple]:
    """Generate vectors with widely varying norms and many ties. One third are identical."""
    rng = random.Random(1)
    vectors = [
        [rng.randint(-2, 2) * rng.choice((1, 9)) for _ in range(4)]
        for _ in range(count)
    ]
    return [(n, vectors[n] if n % 3 else [1, 2, 0, 1]) for n in range(count)]


@pytest.mark.parametrize(
    "rows", [clustered(900), scattered(600)], ids=["clustered", "scattered"]
)
def test_top_k_matches_brute_force(spark, rows):
    result_df = top_inner_products(
        table(spark, rows[::7]), table(spark, rows), 5, **SMALL_BLOCK_OPTIONS
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        top_k_by_dot_product(rows[::7], rows, 5)
    )


def test_routing_prunes_candidates_per_query_group(spark):
    rows = clustered(900)
    queries_df, candidates_df = route_to_tasks(
        table(spark, rows[::7]), table(spark, rows), 5, **SMALL_BLOCK_OPTIONS
    )
    assert (
        candidates_df.count()
        < 0.4 * len(rows) * queries_df.select("group", "block").distinct().count()
    )


def test_routing_spreads_skewed_vectors_across_tasks(spark):
    vectors_df = table(spark, scattered(900))
    for routed_df, row_limit in zip(
        route_to_tasks(
            vectors_df.filter("id < 300"), vectors_df, 5, **SMALL_BLOCK_OPTIONS
        ),
        (24, 160),
    ):
        assert (
            max(
                row[-1]
                for row in routed_df.groupBy("group", "block", "slice")
                .count()
                .collect()
            )
            < row_limit
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [0, 0]),
        (2, []),
        (3, [5]),
        (4, [1, 2, 3]),
        (5, [2**62, 2**62]),
        (6, [-(2**40), 1]),
    ]
    rows += [(7, [2**30 + 1, 1]), (8, [1, 1])]
    invalid_rows = [(None, [9, 9]), (20, None), (21, [1, None])]
    vectors_df = with_conflicting_columns(
        table(spark, rows + rows[-1:] + invalid_rows), "cell", "score", "rank"
    )
    result_df = top_inner_products(vectors_df, vectors_df, 20)
    assert collect_sorted_tuples(result_df) == sort_rows(
        top_k_by_dot_product(rows, rows + rows[-1:], 20)
    )


def test_returns_no_rows_for_empty_queries_or_candidates(spark):
    vectors_df = table(spark, clustered(10))
    assert top_inner_products(vectors_df, vectors_df.limit(0), 3).isEmpty()
    assert top_inner_products(vectors_df.limit(0), vectors_df, 3).isEmpty()


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    nan, infinity = float("nan"), float("inf")
    vectors = [
        [0.5, -0.001, 0.0],
        [],
        None,
        [1.0, None],
        [nan],
        [infinity],
        [-infinity],
    ]
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors)), "key long, embedding array<float>"
    )
    assert collect_sorted_tuples(quantize(embeddings_df, "key", "embedding", 64)) == [
        (0, [32, -1, 0]),
        (1, []),
    ]
