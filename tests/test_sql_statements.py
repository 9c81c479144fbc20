"""Every deterministic job returns the same rows as its reference SQL query."""

import pytest

from starcast.plans import catalog, sql
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize("job", sql.names())
def test_job_matches_sql_on_skewed_edge_case_data(spark, odd_data, as_if_huge, job):
    assert_matches_sql(catalog.discover_jobs()[job](spark, odd_data), job, odd_data)
