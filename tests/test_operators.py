"""Edge cases of the column helpers and return operators on hand-made rows (all made up for the test)."""

from datetime import date


from tests.rows import d, returns, table, ts
from winback.functions import collapse_long_tail, day_diff, dormancy_bucket, epoch_ms_to_timestamp, parse_time_text
from winback.operators import coverage, returns as ret, timeline


def test_time_text_parsing(spark):
    texts = [
        ("2021-01-01 10:00:00", ts("2021-01-01 10:00:00")),
        ("2021-01-01 10:00:00.5", ts("2021-01-01 10:00:00.500000")),
        ("2021-01-01 10:00:00.123456", ts("2021-01-01 10:00:00.123456")),
        ("2021-02-30 00:00:00", None),
        ("0000-00-00 00:00:00", None),
        (" 2021-01-01 10:00:00", None),
        ("2021-01-01T10:00:00", None),
        ("2021-01-01 10:00:00.1234567", None),
        ("n/a", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(parse_time_text("t")).collect()]
    assert got == [want for _, want in texts]


def test_day_difference_counts_midnights(spark):
    df = spark.createDataFrame([(ts("2022-01-01 23:00:00"), ts("2022-01-02 01:00:00"))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(day_diff("b", "a")).first()[0] == 1


def test_epoch_conversion_ignores_session_zone(spark):
    df = spark.createDataFrame([(1606780011060,)], "ms long")
    before = df.select(epoch_ms_to_timestamp("ms")).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = df.select(epoch_ms_to_timestamp("ms")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == ts("2020-11-30 23:46:51")


def test_buckets_and_long_tail(spark):
    df = spark.createDataFrame([(v,) for v in [None, 29, 30, 59, 60, 89, 90, 179, 180, 5000]], "n int")
    got = [r[0] for r in df.select(dormancy_bucket("n", (30, 60, 90, 180))).collect()]
    assert got == [None, None, "30-59", "30-59", "60-89", "60-89", "90-179", "90-179", "180+", "180+"]
    c = spark.createDataFrame([("US",), ("us",), ("GB",), (None,), ("US ",)], "c string")
    assert [r[0] for r in c.select(collapse_long_tail("c", ["US", "UK"])).collect()] == ["US", "Other", "Other", "Other", "Other"]


def _stream(spark, rows):
    return spark.createDataFrame(
        rows, "app_short string, customer_user_id string, country_code string, media_source string, install_time timestamp_ntz, type string"
    )


def test_first_return_per_day_per_app_and_across_apps(spark):
    rows = [
        ("a", "u1", "US", "s", ts("2022-01-01 11:00:00"), "paid"),
        ("b", "u1", "US", "s", ts("2022-01-01 10:00:00"), "paid"),
        ("a", "u1", "US", "s", ts("2022-01-01 09:00:00"), "organic"),
        ("a", "u1", None, "s", None, "paid"),
    ]
    per_app = {(r.app_short, r.install_date, r.install_time) for r in ret.first_per_day(_stream(spark, rows), True).collect()}
    assert per_app == {
        ("a", d("2022-01-01"), ts("2022-01-01 09:00:00")),
        ("b", d("2022-01-01"), ts("2022-01-01 10:00:00")),
        ("a", None, None),
    }
    across = ret.first_per_day(_stream(spark, rows), False).collect()
    assert sorted((r.app_short, str(r.install_time)) for r in across) == [("a", "2022-01-01 09:00:00"), ("a", "None")]


def test_feed_rules_keep_reattributed_installs_only(spark):
    feed = table(
        spark,
        "paid_reinstalls",
        [
            ("a", "u1", "x", "reinstall", "2022-01-05 10:00:00", "2022-01-05 10:00:00", "US", "s", None, d("2022-01-01")),
            # filed a month late: dropped by the install-day rule, kept by the event-day rule
            ("a", "u2", "x", "reinstall", "2022-01-31 10:00:00", "2022-01-31 10:00:00", "US", "s", None, d("2022-02-01")),
        ],
    )
    organic = table(spark, "organic_reinstalls", [])
    retarget = table(
        spark,
        "retargeting_conversions",
        [
            ("a", "u3", "x", "install", "reattribution", "2021-01-01 00:00:00", "2022-01-06 10:00:00", "US", "s", None, d("2022-01-01")),
            ("a", "u4", "x", "open", "reattribution", None, "2022-01-06 10:00:00", "US", "s", None, d("2022-01-01")),
            ("a", "u5", "x", "install", "re-engagement", None, "2022-01-06 10:00:00", "US", "s", None, d("2022-01-01")),
        ],
    )
    by_install = ret.unify_return_feeds(feed, organic, retarget, ["a"], date(2022, 1, 1), date(2022, 3, 1), "install")
    by_event = ret.unify_return_feeds(feed, organic, retarget, ["a"], date(2022, 1, 1), date(2022, 3, 1), "event")
    assert sorted(r.customer_user_id for r in by_install.collect()) == ["u1", "u3"]
    assert sorted(r.customer_user_id for r in by_event.collect()) == ["u1", "u2", "u3"]
    u3 = [r for r in by_event.collect() if r.customer_user_id == "u3"][0]
    assert u3.install_time == ts("2022-01-06 10:00:00") and u3.type == "paid"


def test_switch_date_keeps_duplicate_quirk(spark):
    row = ("a", "u1", d("2022-01-01"), ts("2022-01-01 10:00:00"), "US", "s", ts("2021-10-01 00:00:00"))
    later = ("a", "u1", d("2022-02-01"), ts("2022-02-01 10:00:00"), "US", "s", ts("2021-12-01 00:00:00"))
    out = timeline.with_switch_date(returns(spark, [row, row, later]), date(2023, 12, 1)).collect()
    ends = sorted((r.install_time, r.switch_date) for r in out)
    assert ends == [
        (ts("2022-01-01 10:00:00"), ts("2022-01-01 10:00:00")),
        (ts("2022-01-01 10:00:00"), ts("2022-02-01 10:00:00")),
        (ts("2022-02-01 10:00:00"), ts("2023-12-01 00:00:00")),
    ]


def test_timeline_sets_switch_before_dropping_same_day_rows(spark):
    first = ("a", "u1", d("2022-01-01"), ts("2022-01-01 10:00:00"), "US", "s", ts("2021-10-01 00:00:00"))
    second = ("a", "u1", d("2022-01-01"), ts("2022-01-01 11:00:00"), "US", "s", ts("2021-10-01 00:00:00"))
    empty = returns(spark, [])
    tl = timeline.return_timeline(returns(spark, [first]), returns(spark, [second]), empty, empty, empty, date(2023, 12, 1))
    rows = tl.collect()
    assert len(rows) == 1
    assert rows[0].reinstall_type == "normal" and rows[0].switch_date == ts("2022-01-01 11:00:00")


def test_lost_returns_exclusions(spark):
    first = spark.createDataFrame(
        [
            ("a", "u1", d("2022-06-15"), ts("2022-06-15 10:00:00"), "DE", None, "paid"),
            ("a", "u2", d("2022-06-15"), ts("2022-06-15 10:00:00"), "DE", None, "paid"),
            ("a", "u3", d("2022-06-15"), ts("2022-06-15 10:00:00"), "DE", None, "paid"),
            ("a", "u4", d("2022-06-15"), ts("2022-06-15 10:00:00"), "DE", None, "paid"),
        ],
        "app_short string, customer_user_id string, install_date date, install_time timestamp_ntz, country_code string, media_source string, type string",
    )
    ids = table(spark, "user_ids", [("u1", "b", "p1"), ("u1", "a", None), ("u2", "a", "p2"), ("u3", "a", "p3"), ("u4", "a", "p4")])
    users = table(spark, "users", [("b", "u2", "px", ts("2020-01-01 00:00:00"), "US", 1), ("b", "zz", "p3", ts("2020-01-01 00:00:00"), "US", 1)])
    known = returns(spark, [("a", "u4", d("2021-01-01"), ts("2021-01-01 00:00:00"), None, None, None)])
    out = ret.lost_returns(first, ids, known, users).collect()
    # u1 has two mappings (any app, NULL player included): two rows; u2 has an install, u3's player has one, u4 a known return.
    assert sorted(r.user_id for r in out) == ["u1", "u1"]
    assert {r.last_active for r in out} == {ts("2021-12-16 00:00:00")}


def test_coverage_grids(spark):
    slices = spark.createDataFrame(
        [("A", d("2021-01-01")), ("B", d("2021-01-01")), ("A", d("2021-01-03"))], "app_short string, install_date date"
    )
    matrix = {r.install_date: (r.A, r.B) for r in coverage.coverage_matrix(slices, ["A", "B"]).collect()}
    assert matrix == {d("2021-01-01"): (1, 1), d("2021-01-03"): (1, None)}
    grid = coverage.slice_grid(spark, ["A", "B"], date(2021, 1, 1), date(2021, 1, 3))
    missing = {(r.app_short, r.install_date) for r in coverage.missing_slices(slices, grid).collect()}
    assert missing == {("A", d("2021-01-02")), ("B", d("2021-01-02")), ("B", d("2021-01-03"))}
