"""Test that every job expressible in SQL returns the same result as its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starloom.jobs import JOBS
from tests.support import assert_matches_sql, get_job_runner, get_reference_sql

# Spark session and source fixture names for each scenario.
SCENARIOS = {
    "sample": ("spark", "sample_source"),
    "odd": ("spark", "odd_source"),
    "odd_as_if_large": ("as_if_large", "odd_source"),
    "empty": ("spark", "empty_source"),
}


def _assert_job_matches_sql(name, spark, source):
    assert_matches_sql(
        get_job_runner(name)(spark, source), source, get_reference_sql(JOBS[name])
    )


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected comparisons concurrently, since a single job on so few rows leaves most cores idle."""
    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["setting"], case["job"]): pool.submit(
            _assert_job_matches_sql,
            case["job"],
            *map(request.getfixturevalue, SCENARIOS[case["setting"]])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "job", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
@pytest.mark.parametrize("setting", SCENARIOS)
def test_job_matches_reference_sql(comparisons, setting, job):
    comparisons[setting, job].result()
