"""The cohort mart of a small worked example, checked value by value.

One app; user u1 installs, returns after 45 days, is re-engaged, then returns
through a hidden feed; user u2 only has a lost return.  Purchase amounts are
powers of two so each sum shows which purchases it holds.  All rows are made
up for the test.
"""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.rows import d, returns, table, ts
from winback.config import LifecycleConfig
from winback.operators import cohorts, revenue, timeline

CFG = LifecycleConfig(
    apps=("a",),
    as_of=date(2023, 12, 1),
    kept_countries=("US", "JP", "UK", "DE"),
    kept_sources=("organic", "net_a", "net_b"),
    return_source_relabel=(("restricted", "net_a"),),
)


@pytest.fixture(scope="module")
def case(spark):
    users = table(spark, "users", [("a", "u1", "p1", ts("2022-01-10 12:00:00"), "US", 1)])
    partners = table(spark, "partners", [(1, "organic")])
    user_ids = table(spark, "user_ids", [("u1", "a", "p1"), ("u2", "a", "p2")])
    amounts = [
        ("p1", "2022-01-09 12:00:00", 1),
        ("p1", "2022-01-17 01:00:00", 2),
        ("p1", "2022-04-01 09:00:00", 4),
        ("p1", "2022-04-08 23:00:00", 8),
        ("p1", "2022-05-01 00:00:00", 16),
        ("p1", "2022-06-01 12:00:00", 32),
        ("p1", "2022-09-02 12:00:00", 64),
        ("p2", "2022-07-20 12:00:00", 128),
    ]
    purchases = table(
        spark,
        "purchases",
        [
            (i, "a", p, ts(t), Decimal(v), "a.gems", "store", ts(t))
            for i, (p, t, v) in enumerate(amounts)
        ],
    )
    known = returns(spark, [("a", "u1", d("2022-04-01"), ts("2022-04-01 10:00:00"), "US", "restricted", ts("2022-02-15 09:00:00"))])
    reengaged = returns(spark, [("a", "u1", d("2022-05-01"), ts("2022-05-01 00:00:00"), "US", "net_b", ts("2022-04-08 23:00:00"))])
    hidden = returns(spark, [("a", "u1", d("2022-09-01"), ts("2022-09-01 08:00:00"), "GB", "net_tail", ts("2022-06-01 12:00:00"))])
    lost = returns(spark, [("a", "u2", d("2022-06-15"), ts("2022-06-15 10:00:00"), "DE", None, ts("2021-12-16 00:00:00"))])
    empty = returns(spark, [])
    tl = timeline.return_timeline(known, hidden, lost, reengaged, empty, CFG.as_of)
    firsts = revenue.first_installs(users, partners, CFG.apps)
    installs = revenue.install_revenue(users, partners, purchases, CFG.apps, CFG.start, CFG.end, CFG.horizons)
    qualified = revenue.qualify_returns(tl, user_ids, firsts, 30, CFG.dormancy_edges, CFG.return_source_relabel)
    rr = revenue.return_revenue(qualified, purchases, CFG.horizons)
    ledger = revenue.acquisition_ledger(revenue.install_overlap(installs, rr, CFG.minus_horizons), rr, CFG.horizons, CFG.minus_horizons)
    mart = cohorts.cohort_mart(ledger, CFG.kept_countries, CFG.kept_sources, CFG.horizons, CFG.minus_horizons)
    return {"timeline": tl, "mart": mart}


def test_switch_dates(case):
    got = {(r.user_id, r.reinstall_type): r.switch_date for r in case["timeline"].collect()}
    assert got == {
        ("u1", "normal"): ts("2022-05-01 00:00:00"),
        ("u1", "re-engagement"): ts("2022-09-01 08:00:00"),
        ("u1", "hidden"): ts("2023-12-01 00:00:00"),
        ("u2", "lost"): ts("2023-12-01 00:00:00"),
    }


def test_mart_rows(case):
    cols = ["revenue_7", "revenue_30", "revenue_90", "revenue_180", "revenue_365", "revenue_all"]
    minus = ["revenue_90_after_r_minus", "revenue_180_after_r_minus", "revenue_365_after_r_minus", "revenue_all_after_r_minus"]
    rows = {
        (r.install_month, r.first_install_month, r.country_code, r.media_source, r.install_type, r.reinstall_type): r
        for r in case["mart"].collect()
    }
    expected = {
        (d("2022-01-01"), d("2022-01-01"), "US", "organic", "install", "install"): (1, [1, 3, 15, 63, 127, 127], [12, 12, 12, 24]),
        (d("2022-04-01"), d("2022-01-01"), "US", "net_a", "30-59", "normal"): (1, [12, 12, 12, 12, 12, 24], [0, 0, 0, 0]),
        (d("2022-09-01"), d("2022-01-01"), "Other", "Other", "90-179", "hidden"): (0, [64] * 6, [0, 0, 0, 0]),
        (d("2022-06-01"), None, "DE", "Other", "180+", "lost"): (1, [0, 0, 128, 128, 128, 128], [0, 0, 0, 0]),
    }
    assert set(rows) == set(expected)
    for key, (installs, revs, minus_revs) in expected.items():
        r = rows[key]
        assert r.installs == installs
        assert [r[c] for c in cols] == [float(v) for v in revs]
        assert [r[c] for c in minus] == [float(v) for v in minus_revs]
        assert [r[f"payers_{h}"] for h in ("7", "30", "90", "180", "365", "all")] == [int(v > 0) for v in revs]
        assert [r[f"payers_{h}_minus"] for h in ("90", "180", "365", "all")] == [int(v > 0) for v in minus_revs]


def test_mart_plan_has_no_expand_or_python(case):
    plan = case["mart"]._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan


def test_mart_revenue_equals_ledger_revenue(case):
    total = case["mart"].agg(F.sum("revenue_all")).first()[0]
    assert total == 127 + 24 + 64 + 128
