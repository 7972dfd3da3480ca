"""What was known of each player at the start of each month, as input for models.

A row of a source table counts from the first month start at which it had both happened and been
delivered.  Sums and maxima over all rows that count up to a cutoff then hold nothing that became known
later, and rows delivered afterwards never change them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winback.config import DEFAULT, MART_APPS
from winback.functions.columns import SECONDS_PER_DAY
from winback.jobs.lifecycle import FIRST_INSTALLS_CTE, stream_sql
from winback.operators.purchases import dedup_purchases
from winback.operators.returns import unify_return_feeds
from winback.plans.stages import Stages
from winback.plans.store import Warehouse
from winback.sources import Inputs

USER = ["app_short", "user_id"]
FIRST_CUTOFF, LAST_CUTOFF = date(2021, 2, 1), date(2023, 11, 1)
RECENT_DAYS = 30


def month_after(time: Column | str) -> Column:
    """The first month start later than ``time``."""
    return F.add_months(F.trunc(time, "month"), 1)


def _day_of(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def _activity(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """A snapshot stamped at a month's very start counts at that start already."""
    delivered = month_after(_day_of(F.col("hour") - 1))
    happened = month_after(_day_of(F.col("last_active") / 1000))
    seen = snapshots.where("last_active is not null").join(registry.select("project_id", "app_short"), "project_id")
    day = _day_of(F.col("last_active") / 1000)
    return seen.select("app_short", F.col("event_user").alias("user_id"), F.greatest(delivered, happened).alias("cutoff"), day.alias("active_day"))


def _reinstalls(stream: DataFrame) -> DataFrame:
    """Each day of a user's reinstalls once, from when its first row was delivered."""
    days = stream.where("install_time is not null").groupBy("app_short", F.col("customer_user_id").alias("user_id"), F.to_date("install_time").alias("day"))
    return days.agg(F.min(F.greatest(month_after("install_time"), month_after("month"))).alias("cutoff")).select(*USER, "cutoff", F.lit(1).alias("reinstalls"))


def _purchases(purchases: DataFrame, installs: DataFrame, last: date) -> DataFrame:
    """Monthly purchases of each player, credited to the users whose first install names the player."""
    bought = dedup_purchases(purchases).where("created is not null and player_id is not null")
    bought = bought.select("app_short", "player_id", "created", "revenue_usd", F.greatest(month_after("created"), month_after("received_at")).alias("known"))
    # Two month starts can lie within the recent days; only the first that knows the purchase counts it for good.
    end = F.greatest("known", F.least(F.lit(last), F.trunc(F.col("created") + F.expr(f"interval {RECENT_DAYS} days"), "month")))
    starts = bought.withColumn("cutoff", F.explode(F.sequence("known", end, F.expr("interval 1 month"))))
    new = F.col("cutoff") == F.col("known")
    recent = F.col("created") >= F.col("cutoff").cast("timestamp_ntz") - F.expr(f"interval {RECENT_DAYS} days")
    # At most one row for each player and month is left before the join, however much a player buys.
    monthly = starts.groupBy("app_short", "player_id", "cutoff").agg(
        F.count_if(new).alias("purchases"),
        F.sum(F.when(new, F.col("revenue_usd"))).alias("revenue_all"),
        F.sum(F.when(recent, F.col("revenue_usd"))).alias("revenue_30"),
    )
    return monthly.join(installs.select(*USER, "player_id"), ["app_short", "player_id"]).drop("player_id")


def month_features(
    installs: DataFrame, snapshots: DataFrame, registry: DataFrame, stream: DataFrame, purchases: DataFrame,
    first: date = FIRST_CUTOFF, last: date = LAST_CUTOFF,
) -> DataFrame:
    """One row for each first install and month start after it, from ``first`` to ``last``.

    ``stream`` is the unified reinstall stream with delivery months.  Null ids match nothing.
    """
    start = F.greatest(F.lit(first), month_after("install_datetime"))
    grid = installs.withColumn("start", start).where(F.col("start") <= F.lit(last)).select(
        *USER, F.to_date("install_datetime").alias("install_day"), F.explode(F.sequence("start", F.lit(last), F.expr("interval 1 month"))).alias("cutoff")
    )
    facts = grid
    for more in (_activity(snapshots, registry), _reinstalls(stream), _purchases(purchases, installs, last)):
        facts = facts.unionByName(more.where(F.col("user_id").isNotNull()), allowMissingColumns=True)
    monthly = facts.where(F.col("cutoff") <= F.lit(last)).groupBy(*USER, "cutoff").agg(
        F.max("install_day").alias("install_day"), F.max("active_day").alias("active_day"),
        *[F.sum(c).alias(c) for c in ("reinstalls", "purchases", "revenue_all", "revenue_30")],
    )
    so_far = Window.partitionBy(*USER).orderBy("cutoff").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column).over(so_far), F.lit(0))

    return monthly.select(
        "cutoff", *USER, "install_day",
        F.datediff("cutoff", "install_day").alias("days_since_install"),
        F.datediff("cutoff", F.max("active_day").over(so_far)).alias("days_away"),
        total("reinstalls").cast("long").alias("reinstalls"),
        total("purchases").cast("long").alias("purchases"),
        F.coalesce("revenue_30", F.lit(0)).cast("double").alias("revenue_30"),
        total("revenue_all").cast("double").alias("revenue_all"),
    ).where("install_day is not null").drop("install_day")


def user_month_features(spark: SparkSession, root: str) -> DataFrame:
    """Store the monthly features of every player, partitioned by month, and return them."""
    i, c = Inputs(spark, root), DEFAULT
    s = Stages(i, c)
    stream = unify_return_feeds(i.paid_reinstalls, i.organic_reinstalls, i.retargeting_conversions, c.apps, c.start, c.end, with_month=True)
    features = month_features(s.first_installs, i.activity_snapshots, i.app_registry, stream, i.purchases)
    warehouse = Warehouse.fresh(spark, "features")
    warehouse.replace("user_month_features", features, partition_by=["cutoff"])
    return warehouse.table("user_month_features").select(*features.columns)


USER_MONTH_FEATURES_SQL = f"""
WITH i AS MATERIALIZED ({FIRST_INSTALLS_CTE}),
g AS MATERIALIZED (SELECT cutoff, i.* FROM i JOIN (SELECT CAST(unnest(generate_series(DATE '2021-02-01', DATE '2023-11-01', INTERVAL 1 MONTH)) AS DATE) AS cutoff) ON install_datetime < cutoff),
a AS (SELECT g.cutoff, g.app_short, g.user_id, max(s.last_active) AS last_active
  FROM g JOIN app_registry r USING (app_short) JOIN activity_snapshots s ON s.project_id = r.project_id AND s.event_user = g.user_id
  WHERE s.hour <= epoch(g.cutoff) AND s.last_active < epoch(g.cutoff) * 1000 GROUP BY ALL),
f AS (SELECT g.cutoff, g.app_short, g.user_id, count(DISTINCT CAST(s.install_time AS DATE)) AS reinstalls
  FROM g JOIN ({stream_sql(MART_APPS, "2021-01-01", "2023-10-31", "event", month=True)}) s ON s.app_short = g.app_short AND s.customer_user_id = g.user_id
  WHERE s.install_time < g.cutoff AND s.month < g.cutoff GROUP BY ALL),
p AS (SELECT g.cutoff, g.app_short, g.user_id, count(*) AS purchases, sum(b.revenue_usd) AS revenue_all,
    sum(b.revenue_usd) FILTER (b.created >= g.cutoff - INTERVAL 30 DAY) AS revenue_30
  FROM g JOIN (SELECT DISTINCT * FROM purchases) b USING (app_short, player_id)
  WHERE b.created < g.cutoff AND b.received_at < g.cutoff GROUP BY ALL)
SELECT cutoff, app_short, user_id, cutoff - CAST(install_datetime AS DATE) AS days_since_install,
  cutoff - CAST(make_timestamp(last_active * 1000) AS DATE) AS days_away, coalesce(reinstalls, 0) AS reinstalls,
  coalesce(purchases, 0) AS purchases, coalesce(revenue_30, 0) AS revenue_30, coalesce(revenue_all, 0) AS revenue_all
FROM g LEFT JOIN a USING (cutoff, app_short, user_id) LEFT JOIN f USING (cutoff, app_short, user_id) LEFT JOIN p USING (cutoff, app_short, user_id)
"""
