"""Absences and monthly balances of a few players, worked out by hand."""

from tests.rows import d
from winback.jobs.presence import monthly_balance, survival_curve


def active(spark, days):
    return spark.createDataFrame([(a, u, d(x)) for a, u, xs in days for x in xs], "app_short string, user_id string, day date")


def test_absences_leave_the_risk_when_they_end_or_stay_open(spark):
    rows = active(spark, [
        ("a", "1", ["2023-01-01", "2023-01-31", "2023-01-31"]),  # back after 30 days, then away to the end: 59
        ("a", "2", ["2023-01-01", "2023-02-10", "2023-03-31"]),  # back after 40 and 49 days, seen on the last day
        ("a", "3", ["2023-02-24", "2023-04-20"]),  # away for 35 days at the end; later days do not count
        ("b", "1", ["2023-01-01", "2023-01-30"]),  # 29 days are no absence, the open one brings nobody back
    ])
    found = {(r.app_short, r.days_away): (r.comebacks, r.at_risk, round(r.still_away, 6)) for r in survival_curve(rows, d("2023-03-31")).collect()}
    assert found == {("a", 30): (1, 5, 0.8), ("a", 40): (1, 3, 0.533333), ("a", 49): (1, 2, 0.266667)}


def test_balance_explains_every_month(spark):
    rows = active(spark, [
        ("a", "1", ["2022-12-31", "2023-01-01", "2023-01-02", "2023-05-05"]),
        ("a", "2", ["2023-01-31"]),
        ("b", "1", ["2023-03-01"]),
    ])
    found = sorted((r.app_short, str(r.month)[:7], r.active, r.new, r.retained, r.won_back, r.dropped) for r in monthly_balance(rows).collect())
    assert found == [
        ("a", "2022-12", 1, 1, 0, 0, 0), ("a", "2023-01", 2, 1, 1, 0, 0), ("a", "2023-02", 0, 0, 0, 0, 2),
        ("a", "2023-03", 0, 0, 0, 0, 0), ("a", "2023-04", 0, 0, 0, 0, 0), ("a", "2023-05", 1, 0, 0, 1, 0),
        ("b", "2023-03", 1, 1, 0, 0, 0),
    ]


def test_nobody_active(spark):
    nobody = active(spark, [])
    assert survival_curve(nobody, d("2023-03-31")).collect() == monthly_balance(nobody).collect() == []
