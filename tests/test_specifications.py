"""Check that every job with reference SQL returns the same result as that SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall import plans
from tests.support import assert_rows, get_physical_plan, run_sql

JOBS_WITH_SPECIFICATIONS = {
    name: job for name, job in plans.all_jobs().items() if plans.get_reference_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SPECIFICATIONS)
def test_job_matches_reference_sql(spark, shop_data, odd_data, no_data, name):
    job = JOBS_WITH_SPECIFICATIONS[name]

    def assert_matches_reference(data_dir):
        columns, expected = run_sql(data_dir, plans.get_reference_sql(job))
        result = job(spark, data_dir)
        assert result.columns == columns
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
        )
        assert_rows(result, expected)

    # Query planning dominates the runtime on data this small, so run the datasets concurrently.
    with ThreadPoolExecutor() as pool:
        list(pool.map(assert_matches_reference, (no_data, odd_data, shop_data)))
