"""Attribution of purchases and comebacks, with results worked out by hand."""

from decimal import Decimal

from tests.rows import d, table, ts
from winback.jobs.attribution import attributed_purchases, comebacks_without_return, heavy_players

QUALIFIED = "app_short string, player_id string, install_time timestamp_ntz, switch_date timestamp_ntz, user_id string, reinstall_type string, media_source string, install_date date"
INSTALLS = "app_short string, user_id string, player_id string, install_datetime timestamp_ntz, media_source string"


def purchase(number, created, player="P1", amount="1.00"):
    return (number, "gs_gp", player, created and ts(created), amount and Decimal(amount), "gs.coins", "gp", ts("2023-12-01"))


def test_each_purchase_goes_to_one_return_install_or_nobody(spark):
    # Users 1 and 2 share a player; 2 comes back while 1's long stretch is open.
    returns = [
        ("gs_gp", "P1", ts("2023-01-10"), ts("2023-04-01"), "1", "normal", "organic", d("2023-01-10")),
        ("gs_gp", "P1", ts("2023-02-10 12:00"), ts("2023-02-20"), "2", "lost", None, d("2023-02-10")),
        ("gs_gp", None, ts("2023-01-01"), ts("2023-12-01"), "3", "hidden", "x", d("2023-01-01")),
    ]
    installs = [("gs_gp", "2", "P1", ts("2022-02-01"), "b"), ("gs_gp", "1", "P1", ts("2022-01-01 10:00"), "a")]
    purchases = [
        purchase(1, "2023-01-09 23:59"), purchase(2, "2023-01-10"), purchase(3, "2023-02-10 12:00"), purchase(3, "2023-02-10 12:00"),
        purchase(4, "2023-02-20"), purchase(5, "2023-04-01"), purchase(6, None, amount=None), purchase(7, "2023-02-11", player=None), purchase(8, "2023-02-11", player="p1", amount="-5.00"),
    ]
    out = attributed_purchases(table(spark, "purchases", purchases), spark.createDataFrame(returns, QUALIFIED), spark.createDataFrame(installs, INSTALLS))
    install = ("install", "1", "a", d("2022-01-01"))
    first, second = ("normal", "1", "organic", d("2023-01-10")), ("lost", "2", None, d("2023-02-10"))
    nobody = ("none", None, None, None)
    found = sorted((r.purchase_id, (r.credited_to, r.user_id, r.media_source, r.acquired_on)) for r in out.collect())
    assert found == [(1, install), (2, first), (3, second), (4, first), (5, install), (6, install), (7, nobody), (8, nobody)]


def test_comebacks_that_no_return_explains(spark):
    active = [("a", "1", d(x)) for x in ("2023-01-01", "2023-01-31", "2023-03-02", "2023-03-02", "2023-04-30", "2023-05-29")]
    returns = [("a", "1", d("2023-01-01")), ("a", "1", d("2023-03-02")), ("b", "1", d("2023-04-30")), ("a", "1", None)]
    timeline = spark.createDataFrame(returns, "app_short string, user_id string, install_date date")
    out = comebacks_without_return(spark.createDataFrame(active, "app_short string, user_id string, day date"), timeline)
    # A return on the last active day does not explain the comeback after it; one on the day itself does.
    assert sorted((r.active_day, r.previous_active_day, r.gap_days) for r in out.collect()) == [
        (d("2023-01-31"), d("2023-01-01"), 30), (d("2023-04-30"), d("2023-03-02"), 59)
    ]


def test_heavy_players_hold_one_percent(spark):
    rows = [purchase(i, "2023-01-01", player=f"Q{i}") for i in range(198)] + [purchase(200 + i, "2023-01-01") for i in range(2)]
    rows += [purchase(0, "2023-01-01", player="Q0")] * 5 + [purchase(900, "2023-01-01", player=None)] * 9
    assert [tuple(r) for r in heavy_players(table(spark, "purchases", rows)).collect()] == [("gs_gp", "P1")]
