"""Tests that queries match their reference SQL and handle empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pulsefold.queries import sql
from pulsefold.queries.catalog import all_queries
from tests.compare import assert_tables_equal, run_reference_query

QUERIES = all_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & set(sql.names()))


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield query futures for this module's selected tests. Small jobs run faster concurrently."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [test.callspec.params for test in selected_tests]
    data_dirs = {
        case["tables"]: request.getfixturevalue(f"{case['tables']}_dir")
        for case in cases
    }
    query_args = [(case["name"], data_dirs[case["tables"]]) for case in cases]
    pool = ThreadPoolExecutor(5)
    yield {args: pool.submit(run_query, *args) for args in query_args}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "hostile"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, tables):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    expected = run_reference_query(name, data_dir)
    assert expected.num_rows > 0
    assert_tables_equal(results[name, data_dir].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_handles_empty_input(request, results, name, tables):
    result = results[name, request.getfixturevalue(f"{tables}_dir")].result()
    has_row_per_term = name == "training_effect_on_sleep"
    assert result.num_rows == (4 if has_row_per_term else 0)
