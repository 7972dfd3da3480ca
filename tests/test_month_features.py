"""Monthly features and restated cohorts of a few players, worked out by hand."""

from decimal import Decimal

from tests.rows import d, table, ts
from winback.jobs.features import month_features
from winback.jobs.restatement import contradictions, restated_cohorts
from winback.schemas import COHORT_MART, TIMELINE

INSTALLS = "app_short string, user_id string, player_id string, install_datetime timestamp_ntz, media_source string"
STREAM = "app_short string, customer_user_id string, install_time timestamp_ntz, month date"


def epoch(text):
    return int((ts(text) - ts("1970-01-01")).total_seconds())


def features(spark, purchases, snapshots=(), stream=(), first="2021-02-01", last="2021-04-01"):
    installs = [("a", "1", "P1", ts("2020-12-31 23:00:00"), "x"), ("a", "2", "P1", ts("2021-03-01 00:00:00"), "x"), ("a", "3", None, ts("2021-04-01 00:00:00"), "x")]
    registry = spark.createDataFrame([("a", "t", "as", 7)], "app_short string, title string, platform string, project_id int")
    seen = spark.createDataFrame([(7, "1", epoch(at) * 1000, epoch(stamp)) for at, stamp in snapshots], "project_id int, event_user string, last_active long, hour long")
    rows = [(k, "a", "P1", ts(c), Decimal(v), "s", "st", ts(r)) for k, c, v, r in purchases]
    out = month_features(spark.createDataFrame(installs, INSTALLS), seen, registry, spark.createDataFrame(list(stream), STREAM), table(spark, "purchases", rows), d(first), d(last))
    return {(str(r.cutoff)[:7], r.user_id): r[3:] for r in out.collect()}


def test_only_what_was_known_counts(spark):
    bought = [
        (1, "2021-01-30 00:00:00", "1.10", "2021-01-30 01:00:00"),  # recent on 1 February and, at 30 days exactly, on 1 March
        (1, "2021-01-30 00:00:00", "1.10", "2021-01-30 01:00:00"),  # delivered twice
        (2, "2021-02-20 00:00:00", "2.00", "2021-03-01 00:00:00"),  # arrives as March begins: known in April only
        (3, "2021-03-05 00:00:00", "-0.10", "2021-03-05 01:00:00"),
    ]
    seen = [("2021-01-31 23:59:59", "2021-02-01 00:00:00"), ("2021-02-10 08:00:00", "2021-03-01 01:00:00")]
    back = [("a", "1", ts("2021-01-05 10:00:00"), d("2021-01-01")), ("a", "1", ts("2021-01-05 12:00:00"), d("2021-01-01")), ("a", "1", ts("2021-01-31 10:00:00"), d("2021-02-01"))]
    assert features(spark, bought, seen, back) == {
        ("2021-02", "1"): (32, 1, 1, 1, 1.1, 1.1),
        ("2021-03", "1"): (60, 29, 2, 1, 1.1, 1.1),
        ("2021-04", "1"): (91, 50, 2, 3, -0.1, 3.0),
        ("2021-04", "2"): (31, None, 0, 3, -0.1, 3.0),
    }


def test_later_deliveries_leave_earlier_months_alone(spark):
    early = [(1, "2021-01-10 00:00:00", "5.00", "2021-01-10 00:00:00")]
    late = [(2, "2021-01-11 00:00:00", "7.00", "2021-03-02 00:00:00")]
    before, after = features(spark, early), features(spark, early + late)
    assert {k: v for k, v in before.items() if k[0] < "2021-04"} == {k: v for k, v in after.items() if k[0] < "2021-04"}
    assert after["2021-04", "1"][-1] == 12.0


def test_no_rows_at_all_for_months_before_the_install(spark):
    assert features(spark, [], last="2021-02-01") == {("2021-02", "1"): (32, None, 0, 0, 0.0, 0.0)}


def mart(spark, rows):
    """Rows of (country, installs, payers, revenue); everything else is alike."""
    names = COHORT_MART.fieldNames()
    base = dict.fromkeys(names) | {"app_short": "a", "install_month": d("2023-01-01"), "install_type": "install", "reinstall_type": "install"}
    full = [base | {"country_code": c, "installs": i, "payers_all": p, "revenue_all": r} for c, i, p, r in rows]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in full], COHORT_MART)


def test_restated_cohorts(spark):
    before = mart(spark, [("same", 1, 1, 1.0), ("paid", 1, 0, 0.0), (None, 2, 0, 0.0), ("left", 1, 1, 3.0)])
    paid = mart(spark, [("same", 1, 1, 1.004), ("paid", 1, 1, 2.0), (None, 2, 0, 0.0), ("left", 1, 1, 3.0)])
    after = mart(spark, [("same", 1, 1, 1.004), ("paid", 1, 1, 2.5), (None, 3, 0, 0.0), ("new", 1, 0, 0.0)])
    found = {r.country_code: r[7:] for r in restated_cohorts(before, paid, after).collect()}
    assert found == {
        "paid": ("changed", 1, 1, 0, 1, 1, 0.0, 2.0, 2.5),
        None: ("changed", 2, 3, 0, 0, 0, 0.0, 0.0, 0.0),
        "left": ("gone", 1, 0, 1, 1, 0, 3.0, 3.0, 0.0),
        "new": ("new", 0, 1, 0, 0, 0, 0.0, 0.0, 0.0),
    }


def test_contradictory_timeline_rows(spark):
    def row(user, day, start, end):
        return ("a", user, day and d(day), start and ts(start), None, None, None, end and ts(end), "hidden")

    rows = [
        row("fine", "2023-01-02", "2023-01-02 23:59:59", "2023-01-02 23:59:59"),
        row("other day", "2023-01-03", "2023-01-02 23:59:59", None),
        row("no time", "2023-01-03", None, "2023-01-04 00:00:00"),
        row("nothing", None, None, None),
        row("backwards", "2023-01-03", "2023-01-03 10:00:00", "2023-01-03 09:00:00"),
    ]
    found = {r.user_id: (r.wrong_day, r.ends_before_start) for r in contradictions(spark.createDataFrame(rows, TIMELINE)).collect()}
    assert found == {"other day": (True, False), "no time": (True, False), "backwards": (False, True)}
