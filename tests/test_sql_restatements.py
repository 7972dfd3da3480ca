"""Each job's DataFrame result equals the same rules restated in DuckDB SQL, as a bag of rows."""

import pytest

from tests.compare import diff, duck
from winback.jobs import  lifecycle, stored


@pytest.fixture(scope="module")
def con(small):
    return duck(small)


STORED = [
    (stored.known_returns_backfill, lifecycle.KNOWN_RETURNS_BACKFILL_SQL),
    (stored.known_returns_switch_rewrite, stored.KNOWN_RETURNS_SWITCH_REWRITE_SQL),
    (stored.lifecycle_refresh, lifecycle.COHORT_MART_BUILD_SQL),
]


@pytest.mark.parametrize("job,sql", STORED, ids=[c[0].__name__ for c in STORED])
def test_stored_table_matches_restated_sql(spark, small, con, job, sql):
    assert diff(job(spark, small), con, sql) == ""
