"""Plan shape of the core jobs: filters reach the scans, no Python and no cross products in the hot path."""

import pytest

from winback.config import DEFAULT
from winback.jobs import lifecycle, revenue_reports
from winback.operators.returns import known_returns_from_feeds
from winback.sources import Inputs


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_feed_and_snapshot_filters_reach_the_scan(spark, small):
    i = Inputs(spark, small)
    df = known_returns_from_feeds(
        i.paid_reinstalls, i.organic_reinstalls, i.retargeting_conversions, i.activity_snapshots, i.app_registry,
        DEFAULT.backfill_apps, DEFAULT.backfill_start, DEFAULT.backfill_end,
    )
    text = _formatted(df)
    assert "GreaterThanOrEqual(month,2021-01-01)" in text and "LessThanOrEqual(month,2023-09-01)" in text
    assert "GreaterThanOrEqual(hour,1609459200)" in text
    assert "ReadSchema: struct<app_short:string,customer_user_id:string,install_time:string" in text


@pytest.mark.parametrize(
    "job", [lifecycle.install_revenue, lifecycle.return_revenue, lifecycle.cohort_mart, revenue_reports.top_payers]
)
def test_no_python_or_cross_products(spark, small, job):
    plan = _plan(job(spark, small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "Expand"):
        assert bad not in plan, bad
