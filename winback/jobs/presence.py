"""Who is active, who leaves and who comes back, by the activity snapshots alone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winback.config import DEFAULT
from winback.functions.columns import SECONDS_PER_DAY
from winback.sources import Inputs

USER = ["app_short", "user_id"]


def active_days(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """(app_short, user_id, day) of every snapshot row's last activity, repeats included."""
    day = F.date_from_unix_date(F.floor(F.col("last_active") / (SECONDS_PER_DAY * 1000)).cast("int"))
    seen = snapshots.where("last_active is not null").join(registry.select("project_id", "app_short"), "project_id")
    return seen.select("app_short", F.col("event_user").alias("user_id"), day.alias("day"))


def survival_curve(active: DataFrame, end: date, min_gap_days: int = 30) -> DataFrame:
    """Share of players still away after each length of absence at which somebody came back.

    Absences that last until ``end`` are counted while they last, but not as comebacks (Kaplan-Meier).
    """
    days = active.where(F.col("day") <= F.lit(end)).distinct()
    back = F.lead("day").over(Window.partitionBy(*USER).orderBy("day"))
    away = days.select("app_short", F.datediff(F.coalesce(back, F.lit(end)), "day").alias("days_away"), back.isNotNull().cast("long").alias("back"))
    # From here on, one row for each app and length.
    lengths = away.where(F.col("days_away") >= min_gap_days).groupBy("app_short", "days_away").agg(F.sum("back").alias("comebacks"), F.count(F.lit(1)).alias("absences"))
    longer = Window.partitionBy("app_short").orderBy(F.col("days_away").desc())
    risk = lengths.withColumn("at_risk", F.sum("absences").over(longer)).where("comebacks > 0")
    stay = F.product(1 - F.col("comebacks") / F.col("at_risk")).over(Window.partitionBy("app_short").orderBy("days_away"))
    return risk.select("app_short", "days_away", "comebacks", "at_risk", stay.alias("still_away"))


def comeback_survival_curve(spark: SparkSession, root: str) -> DataFrame:
    """How likely players gone for a month or more are to come back after how long."""
    i = Inputs(spark, root)
    return survival_curve(active_days(i.activity_snapshots, i.app_registry), DEFAULT.end, DEFAULT.min_gap_days)


_ACTIVE_DAYS = """SELECT DISTINCT r.app_short, s.event_user, CAST(make_timestamp(s.last_active * 1000) AS DATE) AS day
FROM activity_snapshots s JOIN app_registry r USING (project_id) WHERE s.last_active IS NOT NULL"""
COMEBACK_SURVIVAL_CURVE_SQL = f"""
WITH d AS (SELECT *, lead(day) OVER (PARTITION BY app_short, event_user ORDER BY day) AS back FROM ({_ACTIVE_DAYS}) WHERE day <= DATE '2023-10-31'),
a AS (SELECT app_short, back, coalesce(back, DATE '2023-10-31') - day AS days_away FROM d WHERE coalesce(back, DATE '2023-10-31') - day >= 30),
c AS (SELECT app_short, days_away, count(back) AS comebacks FROM a GROUP BY ALL HAVING count(back) > 0),
k AS (SELECT c.*, (SELECT count(*) FROM a WHERE a.app_short = c.app_short AND a.days_away >= c.days_away) AS at_risk FROM c)
SELECT *, product(1 - comebacks / at_risk) OVER (PARTITION BY app_short ORDER BY days_away) AS still_away FROM k
"""


def monthly_balance(active: DataFrame) -> DataFrame:
    """Active players of each app and month, split into new, retained and won back, and those who dropped out."""
    months = active.select(*USER, F.trunc("day", "month").alias("month")).distinct()
    own = Window.partitionBy(*USER).orderBy("month")
    next_month = F.add_months("month", 1)
    before, after = F.lag("month").over(own), F.lead("month").over(own)
    joined = F.when(before.isNull(), "new").when(before == F.add_months("month", -1), "retained").otherwise("won_back")
    moves = months.select("app_short", "month", joined.alias("joined"), F.when(after.isNull() | (after > next_month), next_month).alias("left"))
    entries = F.array(F.struct("month", F.col("joined").alias("move")), F.struct(F.col("left").alias("month"), F.lit("dropped").alias("move")))
    moves = moves.select("app_short", F.inline(entries)).where("month is not null")
    kinds = ["new", "retained", "won_back", "dropped"]
    counts = moves.groupBy("app_short", "month").agg(*[F.count_if(F.col("move") == k).alias(k) for k in kinds])
    # An app's last row only says that everybody of its last month left. Months without any move are filled in.
    following = F.lead("month").over(Window.partitionBy("app_short").orderBy("month"))
    filled = counts.withColumn("following", following).where("following is not null").withColumn(
        "shown", F.explode(F.sequence("month", F.add_months("following", -1), F.expr("interval 1 month")))
    )
    own_month = lambda k: F.when(F.col("shown") == F.col("month"), F.col(k)).otherwise(0).alias(k)
    return filled.select("app_short", F.col("shown").alias("month"), *map(own_month, kinds)).select(
        "app_short", "month", (F.col("new") + F.col("retained") + F.col("won_back")).alias("active"), *kinds
    )


def player_balance(spark: SparkSession, root: str) -> DataFrame:
    """Each month's change in an app's active players, explained by who came, stayed, came back and left."""
    i = Inputs(spark, root)
    return monthly_balance(active_days(i.activity_snapshots, i.app_registry))


PLAYER_BALANCE_SQL = f"""
WITH a AS (SELECT DISTINCT app_short, event_user, CAST(date_trunc('month', day) AS DATE) AS month FROM ({_ACTIVE_DAYS})),
f AS (SELECT app_short, event_user, min(month) AS first FROM a GROUP BY ALL),
g AS (SELECT app_short, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM a GROUP BY app_short),
n AS (SELECT a.app_short, a.month, count(*) AS active, count(*) FILTER (a.month = f.first) AS new, count(b.month) AS retained
      FROM a JOIN f USING (app_short, event_user) LEFT JOIN a b ON b.app_short = a.app_short AND b.event_user = a.event_user AND b.month = a.month - INTERVAL 1 MONTH GROUP BY ALL)
SELECT g.app_short, g.month, coalesce(n.active, 0) AS active, coalesce(n.new, 0) AS new, coalesce(n.retained, 0) AS retained,
  coalesce(n.active - n.new - n.retained, 0) AS won_back, coalesce(p.active, 0) - coalesce(n.retained, 0) AS dropped
FROM g LEFT JOIN n USING (app_short, month) LEFT JOIN n p ON p.app_short = g.app_short AND p.month = g.month - INTERVAL 1 MONTH
"""
