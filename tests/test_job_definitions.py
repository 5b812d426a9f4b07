"""Test that each job with a SQL definition matches it on edge-case, sample and empty data."""

import pytest

from tests.comparing import assert_matches_sql_definition, run_sql_definition
from wardhouse.jobs.catalog import JOBS
from wardhouse.jobs.definitions import has_definition

JOBS_WITH_SQL_DEFINITIONS = [name for name in JOBS if has_definition(name)]


@pytest.mark.parametrize("job", JOBS_WITH_SQL_DEFINITIONS)
def test_job_matches_sql_definition(job, result_of, any_dir):
    assert_matches_sql_definition(result_of(job), job, any_dir)


def test_edge_case_data_produces_rows_for_every_job(odd_dir):
    assert [
        job
        for job in JOBS_WITH_SQL_DEFINITIONS
        if not run_sql_definition(job, odd_dir)[1]
    ] == []
