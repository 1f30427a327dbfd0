"""Checks that apply to all jobs: parity with DuckDB, physical plan shape, and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, get_physical_plan, run_reference_sql
from tidemark import catalog

JOBS = catalog.discover_jobs()

# Global aggregates and per-column profiles return a fixed number of rows, even for empty input.
FIXED_ROW_COUNTS = {"time_bounds": 1, "day_bounds": 1, "profile_store": 30}


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected cases concurrently, since jobs on small tables mostly wait on stages."""

    def run_job(name, data_dir):
        result_df = JOBS[name](spark, data_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(8)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(f"{case['data']}_dir")
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", [name for name in JOBS if catalog.has_sql(name)])
def test_job_matches_reference_sql(outcomes, request, name, data):
    expected = run_reference_sql(request.getfixturevalue(f"{data}_dir"), name)
    actual, plan = outcomes[name, data].result()
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_accepts_empty_tables(outcomes, name, data):
    actual, _ = outcomes[name, data].result()
    assert actual.num_rows == FIXED_ROW_COUNTS.get(name, 0)
