"""Check that every job with a SQL definition returns the same result as that SQL."""

import pytest

from chaincrew.definitions import has_sql_definition
from chaincrew.jobs import JOBS
from tests.ahead import prefetch_test_results
from tests.comparing import assert_matches_definition, get_query_plan

JOBS_WITH_DEFINITIONS = [name for name, job in JOBS.items() if has_sql_definition(job)]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    def run_job(name):
        result_df = JOBS[name](spark, sample_dir)
        return result_df, result_df.toArrow()

    yield from prefetch_test_results(request, run_job)


@pytest.fixture(scope="module")
def messy_results(request, spark_at_scale, messy_dir):
    yield from prefetch_test_results(
        request, lambda name: JOBS[name](spark_at_scale, messy_dir).toArrow()
    )


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_definition_with_scalable_plan_on_sample_data(
    sample_results, sample_dir, name
):
    result_df, arrow_table = sample_results[name].result()
    assert_matches_definition(arrow_table, JOBS[name], sample_dir)
    plan = get_query_plan(result_df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_definition_on_messy_data(messy_results, messy_dir, name):
    assert_matches_definition(messy_results[name].result(), JOBS[name], messy_dir)
