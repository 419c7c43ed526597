"""Test built-in queries against their DuckDB SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starlex.plans.directory import all_queries
from starlex.plans.statements import duckdb_statement
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_tables,
    new_session,
    run_duckdb_query,
)

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if duckdb_statement(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

# Session configuration and data directory fixture for each scenario.
SCENARIOS = {
    "sample": ({}, "sample_dir"),
    "awkward": ({}, "awkward_dir"),
    "awkward-as-if-huge": (LARGE_SCALE_CONF, "awkward_dir"),
    "empty": ({}, "empty_dir"),
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected cases, run concurrently as small queries are latency-bound."""
    sessions = {
        setting: new_session(spark, conf) for setting, (conf, _) in SCENARIOS.items()
    }
    data_dirs = {
        setting: request.getfixturevalue(fixture_name)
        for setting, (_, fixture_name) in SCENARIOS.items()
    }

    def run_query(name, setting):
        return QUERIES[name](sessions[setting], data_dirs[setting]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["setting"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setting", SCENARIOS)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_duckdb(request, results, name, setting):
    expected = run_duckdb_query(
        QUERIES[name], request.getfixturevalue(SCENARIOS[setting][1])
    )
    assert_same_tables(results[name, setting].result(), expected)


@pytest.mark.parametrize("setting", ["awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_rows_unless_input_is_empty(results, name, setting):
    """Smoke test only; the sketch, graph and model tests verify these queries' results."""
    assert bool(results[name, setting].result().num_rows) == (setting != "empty")
