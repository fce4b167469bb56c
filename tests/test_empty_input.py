"""Check that jobs handle empty input tables, as in a new league before its first game."""

import pytest

from chaincrew.jobs import JOBS, JOBS_BY_TOPIC
from tests.ahead import prefetch_test_results
from tests.league import write_league

EXPECTED_ROWS_FOR_EMPTY_INPUT = {
    "load_raw_tables": [("teams", None, 0, 0, 0, None)],
    "approx_distinct_players": [("all", None, None, 0, 0)],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    empty_dir = write_league(tmp_path_factory.mktemp("empty"), teams=[])
    yield from prefetch_test_results(
        request, lambda name: JOBS[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - JOBS_BY_TOPIC["single charts"].keys())
)
def test_job_runs_on_empty_tables(results, name):
    assert results[name].result() == EXPECTED_ROWS_FOR_EMPTY_INPUT.get(name, [])
