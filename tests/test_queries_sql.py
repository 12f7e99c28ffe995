"""Every query with expected-result SQL equals it on the smallest data folder."""

import pytest

from windcast import jobs, expected_sql
from tests.compare import compare

# Rewriting the run-partitioned copy of the forecast table is the slow part;
# these run on the same data as the others but take longer.
NAMES = sorted(expected_sql.sql_files())


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_expected_sql(spark, small_dir, name):
    ok, msg = compare(getattr(jobs, name)(spark, small_dir), expected_sql.load(name), small_dir)
    assert ok, msg
