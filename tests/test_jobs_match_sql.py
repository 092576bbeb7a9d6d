"""Check that each job with a reference SQL query returns the same rows as that query on three datasets."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from swipeguard.plans.catalog import jobs
from tests.comparison import assert_same_rows, run_sql

SQL_DEFINITIONS = {
    name: definition
    for name, job in jobs().items()
    if (
        definition := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}
DATA_DIR_FIXTURES = ("awkward_dir", "sample_dir", "empty_dir")


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected test case. Jobs run concurrently because each leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    data_dirs = {tables: request.getfixturevalue(tables) for _, tables in cases}

    def run_job(name: str, tables: str):
        return jobs()[name](spark, data_dirs[tables]).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_job_matches_reference_sql(request, results, name, tables):
    expected = run_sql(SQL_DEFINITIONS[name], request.getfixturevalue(tables))
    assert expected.num_rows > 0 or tables == "empty_dir"
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize(
    "name", [name for name in jobs() if name not in SQL_DEFINITIONS]
)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_job_without_sql_handles_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == (
        5 if name == "scenario_detection_rates" else 0
    )
