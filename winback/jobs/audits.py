"""Data-quality audits of the lifecycle inputs and of the cohort ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from winback.config import DEFAULT, KEPT_COUNTRIES, KEPT_SOURCES
from winback.functions import month_start
from winback.functions.columns import SECONDS_PER_DAY
from winback.jobs.lifecycle import LEDGER_CTE, STREAM_EVENT_CTE, stages
from winback.jobs.sqlparts import in_list, parse_sql
from winback.operators.purchases import dedup_purchases
from winback.operators.returns import with_parsed_times
from winback.schemas import INPUTS
from winback.sources import Inputs


def identity_fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    """(user, app) pairs mapped to two or more players."""
    ids = Inputs(spark, root).user_ids
    return (
        ids.groupBy("user_id", "app_short")
        .agg(F.count_distinct("player_id").alias("players"), F.count(F.lit(1)).alias("mapping_rows"))
        .where(F.col("players") >= 2)
    )


IDENTITY_FANOUT_AUDIT_SQL = """
SELECT user_id, app_short, count(DISTINCT player_id) AS players, count(*) AS mapping_rows
FROM user_ids GROUP BY user_id, app_short HAVING count(DISTINCT player_id) >= 2
"""


def duplicate_install_audit(spark: SparkSession, root: str) -> DataFrame:
    """Users with several install records in one app: all records versus distinct records."""
    users = Inputs(spark, root).users
    # Group whole rows first (NULLs group together), then count the groups per user.
    whole = users.groupBy(*users.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        whole.groupBy("app_short", "user_id")
        .agg(
            F.sum("_copies").cast("long").alias("records"),
            F.count(F.lit(1)).alias("distinct_records"),
            F.min("install_datetime").alias("first_install"),
            F.max("install_datetime").alias("last_install"),
        )
        .where(F.col("records") >= 2)
    )


DUPLICATE_INSTALL_AUDIT_SQL = """
SELECT app_short, user_id, sum(copies) AS records, count(*) AS distinct_records,
  min(install_datetime) AS first_install, max(install_datetime) AS last_install
FROM (SELECT app_short, user_id, player_id, install_datetime, country, partner_id, count(*) AS copies
      FROM users GROUP BY ALL) w
GROUP BY app_short, user_id HAVING sum(copies) >= 2
"""


def unknown_partner_audit(spark: SparkSession, root: str) -> DataFrame:
    """Install records whose partner is NULL or unknown, per app and install month."""
    i = Inputs(spark, root)
    known = i.partners.select("partner_id").distinct().withColumn("_known", F.lit(True))
    unknown = F.col("_known").isNull()
    return (
        i.users.join(known, "partner_id", "left")
        .groupBy("app_short", month_start("install_datetime").alias("install_month"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(unknown, 1)).alias("unknown"),
            F.count_distinct(F.when(unknown, F.col("user_id"))).alias("unknown_users"),
        )
        .withColumn("unknown_share", F.col("unknown") / F.col("records"))
    )


UNKNOWN_PARTNER_AUDIT_SQL = """
SELECT app_short, CAST(date_trunc('month', install_datetime) AS DATE) AS install_month, count(*) AS records,
  count(*) FILTER (WHERE p.partner_id IS NULL) AS unknown,
  count(DISTINCT CASE WHEN p.partner_id IS NULL THEN user_id END) AS unknown_users,
  count(*) FILTER (WHERE p.partner_id IS NULL) / count(*) AS unknown_share
FROM users u LEFT JOIN partners p ON u.partner_id = p.partner_id
GROUP BY 1, 2
"""


def unmatched_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Purchases whose player has no install record and no id mapping in the app."""
    i = Inputs(spark, root)
    # Reduce purchases to one row per (app, player) before joining, so a hot player is one row.
    per_player = dedup_purchases(i.purchases).groupBy("app_short", "player_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("revenue_usd").alias("_rev")
    )
    known = (
        i.users.select("app_short", "player_id")
        .unionByName(i.user_ids.select("app_short", "player_id"))
        .where(F.col("player_id").isNotNull())
        .distinct()
        .withColumn("_matched", F.lit(True))
    )
    unmatched = F.col("_matched").isNull()
    return (
        per_player.join(known, ["app_short", "player_id"], "left")
        .groupBy("app_short")
        .agg(
            F.sum("_n").cast("long").alias("purchases"),
            F.sum("_rev").cast("double").alias("revenue"),
            F.coalesce(F.sum(F.when(unmatched, F.col("_n"))), F.lit(0)).cast("long").alias("unmatched_purchases"),
            F.sum(F.when(unmatched, F.col("_rev"))).cast("double").alias("unmatched_revenue"),
            F.count(F.when(unmatched & F.col("player_id").isNotNull(), 1)).alias("unmatched_players"),
        )
    )


UNMATCHED_PURCHASES_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases),
k AS (SELECT DISTINCT app_short, player_id FROM (SELECT app_short, player_id FROM users UNION ALL
      SELECT app_short, player_id FROM user_ids) WHERE player_id IS NOT NULL),
m AS (SELECT p.*, k.player_id IS NULL AS unmatched FROM p LEFT JOIN k ON p.app_short = k.app_short AND p.player_id = k.player_id)
SELECT app_short, count(*) AS purchases, CAST(sum(revenue_usd) AS DOUBLE) AS revenue,
  count(*) FILTER (WHERE unmatched) AS unmatched_purchases,
  CAST(sum(revenue_usd) FILTER (WHERE unmatched) AS DOUBLE) AS unmatched_revenue,
  count(DISTINCT player_id) FILTER (WHERE unmatched) AS unmatched_players
FROM m GROUP BY app_short
"""


FEEDS = (("paid", "paid_reinstalls"), ("organic", "organic_reinstalls"), ("retargeting", "retargeting_conversions"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows filed under a later month than their event, and purchases received over a day late."""
    i = Inputs(spark, root)
    parts = []
    for source, table in FEEDS:
        typed = with_parsed_times(i.table(table)).where(F.col("event_ts").isNotNull())
        event_month = month_start("event_ts")
        parts.append(
            typed.select(
                F.lit(source).alias("source"), event_month.alias("month"), (F.col("month") != event_month).alias("_late")
            )
        )
    bought = dedup_purchases(i.purchases).where(F.col("created").isNotNull())
    parts.append(
        bought.select(
            F.lit("purchases").alias("source"),
            month_start("created").alias("month"),
            (F.col("received_at") > F.timestamp_add("HOUR", F.lit(24), F.col("created"))).alias("_late"),
        )
    )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("source", "month").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count(F.when(F.col("_late"), 1)).alias("late_rows")
    )


def _late_feed_sql(source, table):
    ev = parse_sql("event_time")
    return (
        f"SELECT '{source}' AS source, CAST(date_trunc('month', CAST({ev} AS DATE)) AS DATE) AS m, "
        f"month <> CAST(date_trunc('month', CAST({ev} AS DATE)) AS DATE) AS late FROM {table} WHERE {ev} IS NOT NULL"
    )


LATE_ARRIVAL_REPORT_SQL = f"""
SELECT source, m AS month, count(*) AS total_rows, count(*) FILTER (WHERE late) AS late_rows FROM (
  {" UNION ALL ".join(_late_feed_sql(s, t) for s, t in FEEDS)}
  UNION ALL
  SELECT 'purchases', CAST(date_trunc('month', created) AS DATE), received_at > created + INTERVAL 24 HOUR
  FROM (SELECT DISTINCT * FROM purchases) p WHERE created IS NOT NULL) x
GROUP BY 1, 2
"""


def feed_overlap_audit(spark: SparkSession, root: str) -> DataFrame:
    """Users reinstalling in one app on one day in two or more feeds."""
    stream = stages(spark, root).return_stream("event", with_feed=True)
    day = F.col("install_time").cast("date")

    def has(feed):
        return F.max(F.col("feed") == feed)

    return (
        stream.where(F.col("customer_user_id").isNotNull() & day.isNotNull())
        .groupBy("app_short", "customer_user_id", day.alias("day"))
        .agg(
            has("paid").alias("in_paid"),
            has("organic").alias("in_organic"),
            has("retargeting").alias("in_retargeting"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(
            F.col("in_paid").cast("int") + F.col("in_organic").cast("int") + F.col("in_retargeting").cast("int") >= 2
        )
    )


FEED_OVERLAP_AUDIT_SQL = f"""
SELECT app_short, customer_user_id, CAST(install_time AS DATE) AS day,
  bool_or(feed = 'paid') AS in_paid, bool_or(feed = 'organic') AS in_organic,
  bool_or(feed = 'retargeting') AS in_retargeting, count(*) AS rows
FROM ({STREAM_EVENT_CTE}) s
WHERE customer_user_id IS NOT NULL AND install_time IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT feed) >= 2
"""

GAP_AUDIT_START, GAP_AUDIT_END = date(2021, 1, 1), date(2023, 10, 31)


def snapshot_gap_audit(spark: SparkSession, root: str) -> DataFrame:
    """(app, day) cells with no snapshot stamped at that day's midnight."""
    i = Inputs(spark, root)
    snaps = i.activity_snapshots
    projects = snaps.select("project_id").distinct()
    apps = i.app_registry.join(projects, "project_id", "left_semi").select("app_short", "project_id")
    present = (
        snaps.where(F.col("hour") % SECONDS_PER_DAY == 0)
        .select("project_id", F.date_from_unix_date((F.col("hour") / SECONDS_PER_DAY).cast("int")).alias("day"))
        .distinct()
    )
    # Each app row expands to the days of the audit range: bounded by the registry and the calendar.
    grid = apps.select(
        "app_short", "project_id", F.explode(F.sequence(F.lit(GAP_AUDIT_START), F.lit(GAP_AUDIT_END))).alias("day")
    )
    return grid.join(present, ["project_id", "day"], "left_anti").select("app_short", "project_id", "day")


SNAPSHOT_GAP_AUDIT_SQL = """
WITH apps AS (SELECT app_short, project_id FROM app_registry WHERE project_id IN (SELECT project_id FROM activity_snapshots)),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2021-01-01', DATE '2023-11-01', INTERVAL 1 DAY) t(d)),
present AS (SELECT DISTINCT project_id, CAST(DATE '1970-01-01' + CAST(hour // 86400 AS INTEGER) AS DATE) AS day
            FROM activity_snapshots WHERE hour % 86400 = 0)
SELECT a.app_short, a.project_id, d.day FROM apps a CROSS JOIN days d
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.project_id = a.project_id AND p.day = d.day)
"""


def unmapped_dimension_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw country and source values that the cohort mart folds into 'Other'."""
    ledger = stages(spark, root).acquisition_ledger
    c = DEFAULT

    def folded(dimension, keep):
        col = F.col(dimension)
        return (
            ledger.where(~F.coalesce(col.isin(list(keep)), F.lit(False)))
            .groupBy(col.alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"))
            .select(F.lit(dimension).alias("dimension"), "value", "rows", "users")
        )

    return folded("country_code", c.kept_countries).unionByName(folded("media_source", c.kept_sources))


UNMAPPED_DIMENSION_VALUES_SQL = f"""
WITH l AS ({LEDGER_CTE})
SELECT 'country_code' AS dimension, country_code AS value, count(*) AS rows, count(DISTINCT user_id) AS users
FROM l WHERE country_code IS NULL OR country_code NOT IN {in_list(KEPT_COUNTRIES)} GROUP BY 2
UNION ALL
SELECT 'media_source', media_source, count(*), count(DISTINCT user_id)
FROM l WHERE media_source IS NULL OR media_source NOT IN {in_list(KEPT_SOURCES)} GROUP BY 2
"""

SCHEMA_REPORT = StructType(
    [
        StructField("table_name", StringType(), True),
        StructField("column_name", StringType(), True),
        StructField("declared_type", StringType(), True),
        StructField("stored_type", StringType(), True),
        StructField("status", StringType(), True),
    ]
)


def schema_report_rows(spark: SparkSession, root: str) -> list[tuple]:
    """Compare each input's stored Parquet schema with its declared schema (metadata only)."""
    rows = []
    for name, declared in INPUTS.items():
        stored = Inputs(spark, root).table(name).schema
        want = {f.name: f.dataType.simpleString() for f in declared.fields}
        have = {f.name: f.dataType.simpleString() for f in stored.fields}
        for col in list(want) + [c for c in have if c not in want]:
            d, s = want.get(col), have.get(col)
            status = "ok" if d == s else "missing" if s is None else "extra" if d is None else "type_mismatch"
            rows.append((name, col, d, s, status))
    return rows


def input_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Declared versus stored schema of every input table, one row per column."""
    return spark.createDataFrame(schema_report_rows(spark, root), SCHEMA_REPORT)


class InputSchemaError(RuntimeError):
    pass


def require_conforming_inputs(spark: SparkSession, root: str) -> None:
    """Raise before any write when an input table's schema differs from its declaration."""
    bad = [r for r in schema_report_rows(spark, root) if r[4] != "ok"]
    if bad:
        raise InputSchemaError("input tables do not match their declared schemas: " + "; ".join(map(str, bad)))
