"""Tests that jobs with exact results match the rows and schema of their reference SQL queries."""

import pytest

from feedsync import jobs
from tests.compare import STATEMENTS, assert_matches_statement


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_query(spark, data_dir, job):
    assert_matches_statement(getattr(jobs, job)(spark, data_dir), job, data_dir)
