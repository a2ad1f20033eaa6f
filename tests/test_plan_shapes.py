"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from pulsefold import vo2max_series
from pulsefold.plans.heart_rate import build_heart_rate_tiles
from pulsefold.plans.metrics import readings
from pulsefold.queries import exports, sleep, tables, training, trends, workouts
from pulsefold.queries.inputs import Inputs
from pulsefold.sources.exports import extract_exports, latest_exports


@pytest.fixture(scope="module")
def at_scale(spark):
    """Return a session with auto-broadcast joins and AQE disabled to mimic large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_daily_plan_has_expected_operator_counts(at_scale, sample_dir, plan_of):
    plan = plan_of(Inputs(at_scale, sample_dir).daily)
    operator_counts = {
        op: plan.count(op) for op in ("FileScan", "Exchange", "Join", "Window [")
    }
    assert operator_counts == {"FileScan": 2, "Exchange": 3, "Join": 1, "Window [": 1}
    assert "Python" not in plan and "source_name" not in plan


def test_timestamps_are_parsed_once_despite_downstream_filters(
    at_scale, sample_dir, plan_of
):
    plan = plan_of(Inputs(at_scale, sample_dir).daily_without_workouts)
    assert plan.count("RLIKE(start_date") == plan.count("RLIKE(end_date") == 1


@pytest.mark.parametrize("query", [tables.normalize_records, tables.normalize_workouts])
def test_normalization_does_not_shuffle(at_scale, sample_dir, plan_of, query):
    assert "Exchange" not in plan_of(query(at_scale, sample_dir))


def test_latest_exports_prunes_content_column(at_scale, sample_dir, plan_of):
    assert "content" not in plan_of(exports.latest_exports(at_scale, sample_dir))


def test_superseded_archives_are_filtered_before_shuffle(at_scale, sample_dir, plan_of):
    files = Inputs(at_scale, sample_dir).archives
    plans = []
    extract_exports(
        files, latest_exports(files), lambda df: plans.append(plan_of(df)) or df
    )
    above_content_scan, _ = re.split(r"FileScan parquet \[[^]]*content", plans[0])
    _, below_shuffle = above_content_scan.split("Exchange")
    assert re.search("BroadcastHashJoin .*LeftSemi", below_shuffle)


@pytest.mark.parametrize(
    ("result_of", "pushed"),
    [
        (lambda inputs: inputs.daily, "GreaterThanOrEqual(end_date,2023-12-31)"),
        (
            lambda inputs: inputs.days_of_reported_weeks,
            "GreaterThanOrEqual(end_date,2024-11-11)",
        ),
        (lambda inputs: vo2max_series(inputs.records), "StringEndsWith(type,VO2Max)"),
        (
            lambda inputs: build_heart_rate_tiles(inputs.records),
            "StringEndsWith(type,HeartRate)",
        ),
    ],
    ids=["daily", "weeks", "series", "heart rate"],
)
def test_date_and_type_filters_are_pushed_down(
    at_scale, sample_dir, plan_of, result_of, pushed
):
    plan = plan_of(result_of(Inputs(at_scale, sample_dir)))
    assert pushed in re.search(r"raw_records.*PushedFilters: \[(.*?)]", plan)[1]


def test_heart_rate_join_shuffles_fewer_rows_than_input_readings(at_scale, sample_dir):
    def count_shuffled_rows(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = (node.children().apply(i) for i in range(node.children().size()))
        rows_written = metric.get().value() if node.nodeName() == "Exchange" else 0
        return rows_written + sum(map(count_shuffled_rows, children))

    result = workouts.workout_heart_rate(at_scale, sample_dir)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan()
    assert (
        0
        < count_shuffled_rows(plan)
        < readings(Inputs(at_scale, sample_dir).records, "HeartRate").count()
    )
    assert not re.search(
        r"NestedLoop|hashpartitioning\(subject_id#\d+, \d", plan.toString()
    )


@pytest.mark.parametrize(
    "query",
    [
        training.exercise_streaks,
        training.fitness_and_fatigue,
        training.rolling_training_load,
        training.running_personal_bests,
        trends.daily_metric_correlations,
        trends.weekly_summary,
    ],
)
def test_per_subject_queries_shuffle_daily_rows_once(
    at_scale, sample_dir, plan_of, query
):
    assert plan_of(query(at_scale, sample_dir)).count("Exchange") == 3


@pytest.mark.parametrize(
    "query",
    [
        tables.personal_daily_summary,
        sleep.sleep_sessions,
        sleep.sleep_stage_transitions,
        sleep.sleep_without_overlap,
        workouts.heart_rate_recovery,
        workouts.heart_rate_zones,
    ],
)
def test_records_are_aggregated_before_any_shuffle(
    at_scale, sample_dir, plan_of, query
):
    plan = plan_of(query(at_scale, sample_dir))
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan)
    above_scan, _ = re.split(r"FileScan .*raw_records", plan)
    assert "Aggregate" in above_scan.rsplit("Exchange", 1)[1]


def test_generated_methods_stay_under_jit_size_limit(at_scale, sample_dir, plan_of):
    inputs = Inputs(at_scale, sample_dir)
    for df in (inputs.daily, inputs.records, inputs.workouts):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        assert max(map(int, method_sizes)) < 8000
