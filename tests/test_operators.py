"""Tests that compare the generic operators with brute-force results on dense random input."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pulsefold.operators.columns import (
    SchemaMismatch,
    check_schema,
    conform_to_schema,
    ensure_columns,
)
from pulsefold.operators.bloom import might_match
from pulsefold.operators.components import connected_components
from pulsefold.operators.moments import compute_moments
from pulsefold.operators.overlaps import overlap_groups
from pulsefold.operators.quantiles import (
    FIVE_NUMBERS,
    five_number_summary,
    large_group_quantiles,
)
from pulsefold.operators.range_totals import tile_readings, aggregate_over_spans
from pulsefold.operators.ranks import rank_values
from pulsefold.operators.spans import merge_spans
from pulsefold.schemas import DATE, DOUBLE, LONG, STRING, struct_of
from pulsefold.plans.daily import order_by_date
from pulsefold.queries.inputs import Inputs
from tests.compare import assert_rows_equal, rows

INTERVAL_SCHEMA = "key int, start_instant long, end_instant long"


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture(scope="module")
def spread_out(spark):
    """Return a session that keeps all eight shuffle partitions, to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_five_number_summary_interpolates_and_keeps_all_null_groups(spark):
    values = [("a", value) for value in (30.0, 45.0, 50.0, 62.0, None)] + [("b", None)]
    input_df = spark.createDataFrame(values, "key string, x double")
    summary_df = five_number_summary(input_df, ["key"], "x")
    assert_rows_equal(summary_df, [("a", 30, 41.25, 47.5, 53, 62), ("b", *[None] * 5)])


def test_large_group_quantiles_match_numpy(spread_out, chance):
    groups = {
        "distinct": [chance.gauss(0, 1) for _ in range(3000)],
        "tied": [float(chance.choice([1, 1, 1, 2, 9])) for _ in range(1002)],
        "single": [4.0],
        None: [1.0, 2.0],
    }
    values = [(key, value) for key, group in groups.items() for value in [*group, None]]
    input_df = spread_out.createDataFrame(values, "key string, x double")
    assert_rows_equal(
        large_group_quantiles(input_df, ["key"], "x", FIVE_NUMBERS),
        [
            (key, len(x), *np.quantile(x, [0, 0.25, 0.5, 0.75, 1]))
            for key, x in groups.items()
        ],
    )


def test_rank_values_matches_brute_force_across_partitions(spread_out, chance):
    values = [
        (chance.choice([0, 0, 0, 1, None]), chance.randrange(200)) for _ in range(900)
    ]
    ranked_df = rank_values(
        spread_out.createDataFrame(values, "key int, x int"), ["key"], "x"
    )
    expected = []
    for key, x in set(values):
        group = [other for other_key, other in values if other_key == key]
        expected.append(
            (key, x, group.count(x), sum(other < x for other in group), len(group))
        )
    assert_rows_equal(ranked_df, expected)


def test_merge_spans_matches_sequential_sweep(spread_out, chance):
    starts = [(chance.randrange(3), chance.randrange(-4000, 4000)) for _ in range(1500)]
    spans = [
        (key, start, start + chance.choice([1, 2, 3, 40]), 1) for key, start in starts
    ]
    sessions = []
    for key, start, end, _ in sorted(spans):
        if sessions and sessions[-1][0] == key and start - sessions[-1][2] <= 10:
            sessions[-1][2:] = max(sessions[-1][2], end), sessions[-1][3] + 1
        else:
            sessions.append([key, start, end, 1])
    input_df = spread_out.createDataFrame(spans, f"{INTERVAL_SCHEMA}, n long")
    assert_rows_equal(merge_spans(input_df, ["key"], 10, ["n"]), sessions)


def test_aggregate_over_spans_matches_nested_loop(spread_out, chance):
    def random_instant():
        day = chance.randint(-2, 2)
        tile = chance.choice([0, 1, 2, 287])
        return 86400 * day + 300 * tile + chance.choice([-1, 0, 1, 150, 299])

    readings = [
        (chance.randrange(2), random_instant(), float(chance.randrange(99)))
        for _ in range(600)
    ]
    spans = {
        (chance.randrange(3), random_instant(), random_instant()) for _ in range(1500)
    }
    expected = []
    for key, start, end in spans:
        values = [
            x
            for reading_key, ts, x in readings
            if reading_key == key and start <= ts <= end
        ]
        aggregates = (sum(values), min(values), max(values)) if values else (None,) * 3
        expected.append((key, start, end, len(values), *aggregates))

    readings_df = spread_out.createDataFrame(readings, "key int, at long, x double")
    spans = spread_out.createDataFrame(spans, INTERVAL_SCHEMA)
    for known_spans in (None, spans):
        tiles = tile_readings(readings_df, ["key"], "at", "x", known_spans)
        assert_rows_equal(aggregate_over_spans(spans, tiles, ["key"]), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = might_match(spark.range(200_000), spark.range(0, 200_000, 4), ["id"])
    assert (
        filtered_df.filter("id % 4 = 0").count() == 50_000
        and filtered_df.count() < 50_100
    )


def test_days_are_ordered_by_subject_and_date(spread_out, hostile_dir):
    days = order_by_date(Inputs(spread_out, hostile_dir).daily).collect()
    keys = [(day.subject_id, day.EndDate) for day in days]
    assert keys == sorted(keys) and len(set(keys)) > 100


def test_connected_components_handles_long_chain_star_and_cycle(spark, chance):
    chain = chance.sample(range(300), 300)
    edges = list(zip(chain, chain[1:])) + [(1099, leaf) for leaf in range(1000, 1099)]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    groups = components({node for edge in edges for node in edge}, edges)
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "node int, neighbour int")),
        [(node, min(group)) for group in groups for node in group - {min(group)}],
    )


def test_overlap_groups_match_pairwise_comparison(spark, chance):
    spans_by_key = defaultdict(set)
    for key in range(4000):
        # Most keys have only two spans, so a transitive path cannot mask a missed edge.
        size, extent = (2, 12) if key >= 20 else (60, 400)
        for _ in range(size):
            start = chance.randint(-extent, extent)
            spans_by_key[key].add((key, start, start + chance.randint(1, 40)))

    def overlaps_by_half(a, b):
        return 2 * (min(a[2], b[2]) - max(a[1], b[1])) >= max(a[2] - a[1], b[2] - b[1])

    spans = set().union(*spans_by_key.values())
    edges = [
        pair
        for group in spans_by_key.values()
        for pair in combinations(group, 2)
        if overlaps_by_half(*pair)
    ]
    actual = defaultdict(set)
    for *span, group_id in rows(
        overlap_groups(spark.createDataFrame(spans, INTERVAL_SCHEMA), ["key"])
    ):
        actual[group_id].add(tuple(span))
    assert set(map(frozenset, actual.values())) == components(spans, edges)


def test_slopes_are_none_when_fit_is_not_unique(spark):
    df = spark.range(50).selectExpr(
        "id AS a",
        "id * id AS b",
        "0.1D * id + 3 AS twin",
        "6.7D AS flat",
        "2 * id - id * id AS y",
    )
    assert compute_moments(df, ["a", "b", "y"]).slopes() == pytest.approx([2, -1])
    assert compute_moments(df, ["a", "twin", "y"]).slopes() is None
    assert compute_moments(df, ["a", "flat", "y"]).slopes() is None
    assert compute_moments(df.filter("a < 0"), ["a", "y"]).slopes() is None


def test_missing_columns_are_added_and_schema_is_enforced(spark):
    schema = struct_of(name=STRING, minutes=LONG, miles=DOUBLE, day=DATE)
    partial_df = spark.createDataFrame(
        [(3.0, "x", "run")], "minutes double, extra string, name string"
    )

    with pytest.raises(SchemaMismatch, match="miles, day"):
        conform_to_schema(partial_df, schema)
    complete_df = ensure_columns(partial_df, schema)
    with pytest.raises(SchemaMismatch, match="minutes is double, not bigint"):
        check_schema(complete_df, schema)

    conformed_df = conform_to_schema(complete_df, schema)
    check_schema(conformed_df, schema)
    assert rows(conformed_df) == [("run", 3, 0.0, None)]
