"""Reports over the return timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winback.functions import day_diff, month_start
from winback.jobs.lifecycle import TIMELINE_CTE, stages

def days_away():
    """Calendar days from the last activity to the return."""
    return day_diff(F.col("install_time"), F.col("last_active"))


def dormancy_label(days):
    return (
        F.when(F.col("last_active").isNull(), "unknown")
        .when(days < 30, "0-29")
        .when(days < 60, "30-59")
        .when(days < 90, "60-89")
        .when(days < 180, "90-179")
        .otherwise("180+")
    )


def dormancy_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Returns and returning users by app, month, return kind and days-away bucket."""
    t = stages(spark, root).return_timeline
    return t.groupBy(
        "app_short", month_start("install_date").alias("month"), "reinstall_type", dormancy_label(days_away()).alias("bucket")
    ).agg(F.count(F.lit(1)).alias("returns"), F.count_distinct("user_id").alias("users"))


_DORM_SQL = "date_diff('day', CAST(last_active AS DATE), CAST(install_time AS DATE))"

DORMANCY_DISTRIBUTION_SQL = f"""
SELECT app_short, CAST(date_trunc('month', install_date) AS DATE) AS month, reinstall_type,
  CASE WHEN last_active IS NULL THEN 'unknown' WHEN {_DORM_SQL} < 30 THEN '0-29' WHEN {_DORM_SQL} < 60 THEN '30-59'
       WHEN {_DORM_SQL} < 90 THEN '60-89' WHEN {_DORM_SQL} < 180 THEN '90-179' ELSE '180+' END AS bucket,
  count(*) AS returns, count(DISTINCT user_id) AS users
FROM ({TIMELINE_CTE}) t GROUP BY 1, 2, 3, 4
"""


def return_counts_by_kind(spark: SparkSession, root: str) -> DataFrame:
    """Daily returns and returning users per app and return kind, with each kind's share of the day."""
    t = stages(spark, root).return_timeline
    counts = t.groupBy("app_short", "install_date", "reinstall_type").agg(
        F.count(F.lit(1)).alias("returns"), F.count_distinct("user_id").alias("users")
    )
    day = Window.partitionBy("app_short", "install_date")
    return counts.withColumn("share", F.col("returns") / F.sum("returns").over(day))


RETURN_COUNTS_BY_KIND_SQL = f"""
SELECT *, returns / sum(returns) OVER (PARTITION BY app_short, install_date) AS share FROM (
  SELECT app_short, install_date, reinstall_type, count(*) AS returns, count(DISTINCT user_id) AS users
  FROM ({TIMELINE_CTE}) t GROUP BY 1, 2, 3) x
"""


def reinstalls_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Per user and app: returns of each kind and the first and last return times."""
    t = stages(spark, root).return_timeline

    def kind(k):
        return F.count(F.when(F.col("reinstall_type") == k, 1))

    return t.groupBy("app_short", "user_id").agg(
        kind("normal").alias("normal"),
        kind("hidden").alias("hidden"),
        kind("lost").alias("lost"),
        kind("re-engagement").alias("reengagement"),
        F.count(F.lit(1)).alias("total"),
        F.min("install_time").alias("first_return"),
        F.max("install_time").alias("last_return"),
    )


REINSTALLS_PER_USER_SQL = f"""
SELECT app_short, user_id, count(*) FILTER (WHERE reinstall_type = 'normal') AS normal,
  count(*) FILTER (WHERE reinstall_type = 'hidden') AS hidden, count(*) FILTER (WHERE reinstall_type = 'lost') AS lost,
  count(*) FILTER (WHERE reinstall_type = 're-engagement') AS reengagement, count(*) AS total,
  min(install_time) AS first_return, max(install_time) AS last_return
FROM ({TIMELINE_CTE}) t GROUP BY 1, 2
"""


def inter_return_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days since the same user's previous return in the app, for every timeline row."""
    t = stages(spark, root).return_timeline
    # Rows are unique per (app, user, day); NULL days sort first and have no earlier day.
    w = Window.partitionBy("app_short", "user_id").orderBy(F.col("install_date").asc_nulls_first())
    prev = F.when(F.col("install_date").isNotNull(), F.lag("install_date").over(w))
    return t.select("app_short", "user_id", "install_date", "reinstall_type", prev.alias("prev_install_date")).withColumn(
        "gap_days", F.datediff("install_date", "prev_install_date")
    )


INTER_RETURN_GAPS_SQL = f"""
SELECT app_short, user_id, install_date, reinstall_type, prev_install_date,
  CAST(date_diff('day', prev_install_date, install_date) AS INTEGER) AS gap_days FROM (
  SELECT *, CASE WHEN install_date IS NOT NULL THEN
      lag(install_date) OVER (PARTITION BY app_short, user_id ORDER BY install_date ASC NULLS FIRST) END AS prev_install_date
  FROM ({TIMELINE_CTE}) t) x
"""


def user_timeline_export(spark: SparkSession, root: str) -> DataFrame:
    """Each user's returns in an app as one list ordered by day.

    A user has at most one timeline row per day, so each list is bounded by
    the number of days covered.
    """
    t = stages(spark, root).return_timeline
    item = F.struct("install_date", "install_time", "reinstall_type", "switch_date")
    return (
        t.groupBy("app_short", "user_id")
        .agg(F.array_sort(F.collect_list(item)).alias("returns"))
        .select("app_short", "user_id", F.size("returns").cast("int").alias("n_returns"), "returns")
    )


def approx_dormancy_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of days away per app and return kind."""
    t = stages(spark, root).return_timeline.where(F.col("last_active").isNotNull())
    q = F.percentile_approx(days_away(), [0.5, 0.9], 10000)
    return (
        t.groupBy("app_short", "reinstall_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("app_short", "reinstall_type", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))
    )
