"""Test jobs against their reference SQL on edge-case data, with salting and splitting applied as at scale."""

import pytest

from rehome.expected import expected_sql
from rehome.jobs import JOBS
from tests.sites import generate_edge_case_site
from tests.support import assert_matches_sql, side_by_side, write_site


@pytest.fixture(scope="module")
def outcomes(request, spark, as_if_large, tmp_path_factory):
    site_path = write_site(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_site()
    )

    def check_job(job):
        assert_matches_sql(
            JOBS[job](spark, site_path), site_path, expected_sql(JOBS[job])
        )

    with side_by_side(request, check_job) as futures:
        yield futures


@pytest.mark.parametrize("job", [name for name in JOBS if expected_sql(JOBS[name])])
def test_job_matches_reference_sql(outcomes, job):
    outcomes[job].result()
