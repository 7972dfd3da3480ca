"""Revenue compared between mart, ledger and purchases, and traced to campaigns, worked out by hand."""

from decimal import Decimal

from tests.rows import d, table, ts
from winback.jobs import reconciliation as rec
from winback.jobs.lifecycle import stages
from winback.plans.store import Warehouse
from winback.plans.tables import build_cohort_mart


def purchases(spark, rows):
    return table(spark, "purchases", [(n, "gs_gp", p, c and ts(c), Decimal(a), "gs.coins", "gp", ts("2023-12-01")) for n, p, c, a in rows])


def test_purchases_of_overlapping_returns_count_once(spark):
    stretches = [  # player, month of the return, start, end
        ("P1", "2023-01-05", "2023-01-05 10:00", "2023-02-01"), ("P1", "2023-01-20", "2023-01-20", "2023-03-01"), ("P1", "2023-01-28", "2023-04-01", "2023-04-02"),
        ("P1", "2023-02-10", "2023-02-10", "2023-02-20"), (None, "2023-01-01", "2023-01-01", "2023-12-01"), ("P1", None, "2023-04-01", "2023-04-01 12:00"),
    ]
    qualified = spark.createDataFrame([("gs_gp", p, day and d(day), ts(a), ts(b)) for p, day, a, b in stretches], "app_short string, player_id string, install_date date, install_time timestamp_ntz, switch_date timestamp_ntz")
    bought = purchases(spark, [
        (1, "P1", "2023-01-05 09:59", "1"), (2, "P1", "2023-01-05 10:00", "2"), (3, "P1", "2023-01-25", "4"), (3, "P1", "2023-01-25", "4"),
        (4, "P1", "2023-02-15", "8"), (5, "P1", "2023-03-01", "16"), (6, "P1", "2023-03-15", "32"), (7, "P1", "2023-04-01", "64"), (8, "P1", None, "128"), (9, None, "2023-02-15", "256"),
    ])
    sums = rec.return_purchases(qualified, bought).groupBy("install_month").sum("amount").collect()
    assert {r[0]: int(r[1]) for r in sums} == {d("2023-01-01"): 2 + 4 + 8 + 16 + 64, d("2023-02-01"): 8, None: 64}


def test_players_of_equal_install_records_count_once(spark):
    rows = [  # user, player, time, country: user 1 has two equal records with different players and a later one
        ("1", "P1", "2023-01-05", None), ("1", "P2", "2023-01-05", None), ("1", "P3", "2023-01-06", "DE"), ("2", "P1", "2023-01-31", "DE"), ("3", None, "2023-01-01", "DE"), ("4", "P1", "2023-02-01", "DE"),
    ]
    records = spark.createDataFrame([("gs_gp", u, p, ts(t), c, "organic") for u, p, t, c in rows], "app_short string, user_id string, player_id string, install_datetime timestamp_ntz, country_code string, media_source string")
    bought = purchases(spark, [(1, "P1", None, "1"), (1, "P1", None, "1"), (2, "P2", "2020-01-01", "2"), (3, "P3", "2023-01-07", "4")])
    sums = rec.install_purchases(records, bought).groupBy("install_month").sum("amount").collect()
    assert {r[0]: int(r[1]) for r in sums} == {d("2023-01-01"): 3, d("2023-02-01"): 1}


def test_damaged_mart_is_flagged(spark, small):
    st, warehouse = stages(spark, small), Warehouse.fresh(spark, "damaged")
    build_cohort_mart(st, warehouse)
    sound = rec.reconcile_stored(st, warehouse).collect()
    assert sound and not any(r.mart_disagrees for r in sound)
    mart = warehouse.table("cohort_mart")
    lost = mart.where("revenue_all > 0 and reinstall_type <> 'install'").select("app_short", "install_month").orderBy("app_short", "install_month").first()
    kept = ~((mart.app_short == lost.app_short) & (mart.install_month == lost.install_month) & (mart.reinstall_type != "install"))
    warehouse.replace("cohort_mart", mart.where(kept))
    damaged = [(r.app_short, r.install_month) for r in rec.reconcile_stored(st, warehouse).collect() if r.mart_disagrees]
    assert damaged == [tuple(lost)]


def test_returns_count_under_the_campaign_of_their_feed_row(spark):
    timeline = [
        ("a", "1", d("2023-01-01"), "normal", ts("2023-01-01 10:00"), None, "x"), ("a", "2", None, "lost", None, "DE", None),
        ("a", "2", d("2023-02-01"), "hidden", ts("2023-02-01"), "DE", "x"), ("a", "1", d("2023-03-01"), "normal", ts("2023-03-01"), "DE", "x"),
    ]
    kept = "reinstall_type string, install_time timestamp_ntz, country_code string, media_source string"
    feed = [  # the last three rows each differ from a return in one kept column
        ("a", "1", "normal", ts("2023-01-01 10:00"), None, "x", "b "), ("a", "1", "normal", ts("2023-01-01 10:00"), None, "x", "B"), ("a", "1", "normal", ts("2023-01-01 10:00"), None, "x", None),
        ("a", "2", "lost", None, "DE", None, "B"), ("a", "1", "lost", ts("2023-03-01"), "DE", "x", "no"), ("a", "2", "normal", ts("2023-02-01"), "DE", "x", "no"), ("a", "1", "normal", ts("2023-03-01"), "FR", "x", "no"),
    ]
    traced = rec.traced_campaigns(spark.createDataFrame(timeline, f"app_short string, user_id string, install_date date, {kept}"), spark.createDataFrame(feed, f"app_short string, user_id string, {kept}, campaign string"))
    amounts = [("a", "1", d("2023-01-01"), 5), ("a", "2", None, None), ("a", "2", d("2023-02-01"), 7), ("a", "1", d("2023-03-01"), -7)]
    revenue = spark.createDataFrame(amounts, "app_short string, user_id string, install_date date, revenue_all_after_r int").selectExpr("*", "revenue_all_after_r as revenue_30_after_r", "0 as revenue_365_after_r")
    found = {r.campaign: tuple(r)[2:] for r in rec.campaign_revenue(revenue, traced).collect()}
    assert found == {"B": (2, 2, 1, 5.0, 0.0, 5.0), None: (2, 2, 1, 0.0, 0.0, 0.0)}
