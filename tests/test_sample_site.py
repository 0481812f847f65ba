"""Check that each job with a reference SQL query matches that query's result on the sample site."""

import pytest

from rehome.expected import expected_sql
from rehome.jobs import JOBS
from tests.support import assert_matches_sql, sample_site_path, side_by_side


@pytest.fixture(scope="module")
def outcomes(request, spark):
    site = sample_site_path("sf0.001")

    def check_job(job):
        assert_matches_sql(JOBS[job](spark, site), site, expected_sql(JOBS[job]))

    with side_by_side(request, check_job) as futures:
        yield futures


@pytest.mark.parametrize(
    "job", [name for name, job in JOBS.items() if expected_sql(job)]
)
def test_job_matches_reference_sql(outcomes, job):
    outcomes[job].result()
