"""Checks that revenue in the reports adds up: the mart against its ledger and purchases, returns by campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winback.config import BACKFILL_APPS, MART_APPS
from winback.functions import asc_last
from winback.jobs.lifecycle import INSTALL_REVENUE_CTE, LEDGER_CTE, QUALIFIED_CTE, RETURN_REVENUE_CTE, TIMELINE_CTE, mart_sql, money, stages, stream_sql
from winback.operators.purchases import dedup_purchases
from winback.operators.returns import unify_return_feeds
from winback.operators.revenue import install_records_in_range
from winback.plans.stages import Stages
from winback.plans.store import Warehouse
from winback.plans.tables import build_cohort_mart

PLAYER = ["app_short", "player_id"]
COHORT = ["app_short", "install_month"]
CENTS = "decimal(38,2)"


def install_purchases(records: DataFrame, purchases: DataFrame) -> DataFrame:
    """(app_short, install_month, amount) of the players behind each month's cohort installs, each player once a month.

    ``records`` are install records in range.  All records equal to a user's earliest one belong to its cohort install.
    """
    earliest = Window.partitionBy("app_short", "user_id").orderBy(*asc_last("install_datetime", "country_code", "media_source"))
    players = records.withColumn("rank", F.rank().over(earliest)).where("rank = 1 and player_id is not null")
    players = players.select(*PLAYER, F.trunc("install_datetime", "month").alias("install_month")).distinct()
    spent = dedup_purchases(purchases).groupBy(*PLAYER).agg(F.sum("revenue_usd").alias("amount"))
    return players.join(spent, PLAYER).select(*COHORT, "amount")


def return_purchases(qualified: DataFrame, purchases: DataFrame) -> DataFrame:
    """(app_short, install_month, amount) of purchases made during a month's returns, each purchase once a month.

    A player's overlapping stretches are merged first, so a purchase lies in one of them at most.  They
    are dealt by calendar month, which spreads the purchases of a busy player over many tasks.
    """
    stretches = qualified.where("player_id is not null and install_time <= switch_date").select(
        *PLAYER, F.trunc("install_date", "month").alias("install_month"), "install_time", "switch_date"
    ).distinct()
    order = Window.partitionBy(*PLAYER, "install_month").orderBy("install_time", "switch_date")
    apart = F.col("install_time") > F.max("switch_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    merged = stretches.withColumn("apart", F.when(apart, 1).otherwise(0)).withColumn(
        "stretch", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0))
    ).groupBy(*PLAYER, "install_month", "stretch").agg(F.min("install_time").alias("since"), F.max("switch_date").alias("until"))
    month = lambda c: F.trunc(F.col(c).cast("date"), "month")
    dealt = merged.withColumn("month", F.explode(F.sequence(month("since"), month("until"), F.expr("interval 1 month"))))
    bought = dedup_purchases(purchases).select(*PLAYER, month("created").alias("month"), "created", F.col("revenue_usd").alias("amount"))
    return bought.join(dealt, [*PLAYER, "month"]).where("created between since and until").select(*COHORT, "amount")


def reconcile(mart: DataFrame, ledger: DataFrame, of_installs: DataFrame, of_returns: DataFrame) -> DataFrame:
    """Revenue of each app and month by mart, ledger and purchases, for installs and returns, and whether they differ."""
    kind = F.when(F.col("reinstall_type") == "install", "install").otherwise("return")
    booked = lambda rows, month, source: rows.select("app_short", month.alias("install_month"), F.concat(F.lit(f"{source}_"), kind).alias("part"), F.col("revenue_all").cast(CENTS).alias("amount"))
    bought = lambda rows, part: rows.select(*COHORT, F.lit(part).alias("part"), F.col("amount").cast(CENTS).alias("amount"))
    rows = (
        booked(mart, F.col("install_month"), "mart").unionByName(booked(ledger, F.trunc("install_date", "month"), "ledger"))
        .unionByName(bought(of_installs, "purchase_install")).unionByName(bought(of_returns, "purchase_return"))
    )
    parts = [f"{source}_{kind}" for kind in ("install", "return") for source in ("mart", "ledger", "purchase")]
    sums = rows.groupBy(*COHORT).agg(*[F.coalesce(F.sum(F.when(F.col("part") == p, F.col("amount"))), F.lit(0)).cast(CENTS).alias(p) for p in parts])
    differ = lambda a, b: (F.col(f"{a}_install") != F.col(f"{b}_install")) | (F.col(f"{a}_return") != F.col(f"{b}_return"))
    return sums.select(*COHORT, *money(*parts), differ("mart", "ledger").alias("mart_disagrees"), differ("ledger", "purchase").alias("purchases_disagree"))


def reconcile_stored(st: Stages, warehouse: Warehouse) -> DataFrame:
    """Check the ``cohort_mart`` that ``warehouse`` holds against its ledger and the purchases."""
    c, i = st.config, st.inputs
    records = install_records_in_range(i.users, i.partners, c.apps, c.start, c.end)
    return reconcile(
        warehouse.table("cohort_mart"), warehouse.table("acquisition_ledger"), install_purchases(records, st.purchases), return_purchases(st.qualified_returns, st.purchases)
    )


def mart_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Store the cohort mart, then compare what was stored with the ledger and with the purchases themselves.

    A mart that differs from its ledger is damaged.  A ledger that differs from the purchases shows
    revenue counted more than once: redelivered purchases, repeated id mappings or install records.
    """
    st, warehouse = stages(spark, root), Warehouse.fresh(spark, "reconciliation")
    build_cohort_mart(st, warehouse)
    return reconcile_stored(st, warehouse)


_PARTS = {
    "mart": "SELECT app_short, install_month, reinstall_type = 'install' AS installs, CAST(revenue_all AS DECIMAL(38,2)) AS amount FROM m",
    "ledger": "SELECT app_short, CAST(date_trunc('month', install_date) AS DATE), reinstall_type = 'install', revenue_all FROM l",
    "purchase": f"""
      SELECT app_short, month, true, revenue_usd FROM (
        SELECT DISTINCT p.app_short, date_trunc('month', r.install_date) AS month, p.purchase_id, p.revenue_usd
        FROM ({INSTALL_REVENUE_CTE}) r JOIN users u ON u.app_short = r.app_short AND u.user_id = r.user_id
          AND u.install_datetime = r.install_datetime AND u.country IS NOT DISTINCT FROM r.country_code
        JOIN partners a ON a.partner_id = u.partner_id AND a.media_source IS NOT DISTINCT FROM r.media_source
        JOIN purchases p ON p.app_short = u.app_short AND p.player_id = u.player_id)
      UNION ALL SELECT app_short, month, false, revenue_usd FROM (
        SELECT DISTINCT p.app_short, date_trunc('month', q.install_date) AS month, p.purchase_id, p.revenue_usd
        FROM ({QUALIFIED_CTE}) q JOIN purchases p ON p.app_short = q.app_short AND p.player_id = q.player_id
          AND p.created BETWEEN q.install_time AND q.switch_date)""",
}
_SUM = "coalesce(sum(amount) FILTER (part = '{0}' AND {1}), 0)"
_INSTALLS, _RETURNS = ({part: _SUM.format(part, which) for part in _PARTS} for which in ("installs", "NOT installs"))
MART_RECONCILIATION_SQL = f"""
WITH l AS MATERIALIZED ({LEDGER_CTE}), m AS ({mart_sql("SELECT * FROM l")}),
x AS ({" UNION ALL ".join(f"SELECT '{part}' AS part, * FROM ({sql}) AS t(app_short, install_month, installs, amount)" for part, sql in _PARTS.items())})
SELECT app_short, CAST(install_month AS DATE) AS install_month,
  {", ".join(f"CAST({s} AS DOUBLE)" for s in [*_INSTALLS.values(), *_RETURNS.values()])},
  {_INSTALLS["mart"]} <> {_INSTALLS["ledger"]} OR {_RETURNS["mart"]} <> {_RETURNS["ledger"]} AS mart_disagrees,
  {_INSTALLS["ledger"]} <> {_INSTALLS["purchase"]} OR {_RETURNS["ledger"]} <> {_RETURNS["purchase"]} AS purchases_disagree
FROM x GROUP BY app_short, CAST(install_month AS DATE)
"""


def traced_campaigns(timeline: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """(app_short, user_id, install_date, campaign) of timeline returns that came from a feed row.

    ``feed_rows`` hold the campaign beside the columns that a return keeps of its feed row.  Nulls equal
    each other; of several fitting rows the smallest campaign counts.
    """
    kept = ["app_short", "user_id", "reinstall_type", "install_time", "country_code", "media_source"]
    source = feed_rows.groupBy(*kept).agg(F.min("campaign").alias("campaign")).alias("s")
    t = timeline.alias("t")
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}")) for c in kept]
    return t.join(source, same).select("t.app_short", "t.user_id", "t.install_date", "s.campaign")


def campaign_revenue(returns: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Returns, users, payers and revenue of each (app, campaign); returns without a known campaign count under null."""
    r, c = returns.alias("r"), campaigns.alias("c")
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"c.{k}")) for k in ("app_short", "user_id", "install_date")]
    total = lambda h: F.sum(F.coalesce(f"revenue_{h}_after_r", F.lit(0))).alias(f"revenue_{h}")
    horizons = ("30", "365", "all")
    # One row for each user first, so that users and payers are counted without a distinct count.
    by_user = r.join(c, same, "left").groupBy("r.app_short", "c.campaign", "r.user_id").agg(
        F.count(F.lit(1)).alias("returns"), F.max(F.when(F.col("revenue_all_after_r") > 0, 1).otherwise(0)).alias("payer"), *map(total, horizons)
    )
    return by_user.groupBy("app_short", "campaign").agg(
        F.sum("returns").alias("returns"), F.count("user_id").alias("users"), F.sum("payer").cast("long").alias("payers"),
        *[F.sum(f"revenue_{h}").cast("double").alias(f"revenue_{h}") for h in horizons],
    )


def return_revenue_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Revenue credited to returns, by the campaign that brought the user back."""
    st = stages(spark, root)
    c, i = st.config, st.inputs
    feeds = (i.paid_reinstalls, i.organic_reinstalls, i.retargeting_conversions)
    known = unify_return_feeds(*feeds, c.backfill_apps, c.backfill_start, c.backfill_end, "install", with_campaign=True)
    lost = unify_return_feeds(*feeds, c.apps, c.start, c.end, "event", with_campaign=True)
    rows = known.withColumn("reinstall_type", F.lit("normal")).unionByName(lost.withColumn("reinstall_type", F.lit("lost")))
    return campaign_revenue(st.return_revenue, traced_campaigns(st.return_timeline, rows.withColumnRenamed("customer_user_id", "user_id")))


RETURN_REVENUE_BY_CAMPAIGN_SQL = f"""
WITH r AS ({RETURN_REVENUE_CTE}), t AS ({TIMELINE_CTE}),
f AS (SELECT 'normal' AS kind, * FROM ({stream_sql(BACKFILL_APPS, "2021-01-01", "2023-09-30", "install", campaign=True)})
      UNION ALL SELECT 'lost', * FROM ({stream_sql(MART_APPS, "2021-01-01", "2023-10-31", "event", campaign=True)})),
c AS (SELECT t.app_short, t.user_id, t.install_date, min(f.campaign) AS campaign FROM t JOIN f ON f.kind = t.reinstall_type
        AND f.app_short = t.app_short AND f.customer_user_id = t.user_id AND f.install_time IS NOT DISTINCT FROM t.install_time
        AND f.country_code IS NOT DISTINCT FROM t.country_code AND f.media_source IS NOT DISTINCT FROM t.media_source GROUP BY ALL)
SELECT r.app_short, c.campaign, count(*) AS returns, count(DISTINCT r.user_id) AS users,
  count(DISTINCT CASE WHEN revenue_all_after_r > 0 THEN r.user_id END) AS payers, CAST(sum(coalesce(revenue_30_after_r, 0)) AS DOUBLE) AS revenue_30,
  CAST(sum(coalesce(revenue_365_after_r, 0)) AS DOUBLE) AS revenue_365, CAST(sum(coalesce(revenue_all_after_r, 0)) AS DOUBLE) AS revenue_all
FROM r LEFT JOIN c ON c.app_short = r.app_short AND c.user_id = r.user_id AND c.install_date IS NOT DISTINCT FROM r.install_date
GROUP BY r.app_short, c.campaign
"""
