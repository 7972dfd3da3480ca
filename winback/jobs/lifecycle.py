"""Jobs of the lifecycle chain: feeds -> known and lost returns -> timeline -> revenue -> cohort mart.

Each job runs with the default ``LifecycleConfig`` (as_of 2023-12-01).  The
``*_SQL`` constants restate the same rules as DuckDB SQL over the input
tables; tests compare the DataFrame results with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.config import BACKFILL_APPS, DEFAULT, KEPT_COUNTRIES, KEPT_SOURCES, MART_APPS
from winback.jobs.sqlparts import in_list, parse_sql
from winback.operators import returns as ret
from winback.plans.stages import Stages
from winback.sources import Inputs


def stages(spark: SparkSession, root: str) -> Stages:
    return Stages(Inputs(spark, root), DEFAULT)


def money(*names: str):
    return [F.col(n).cast("double").alias(n) for n in names]


REVENUE = ["revenue_7", "revenue_30", "revenue_90", "revenue_180", "revenue_365", "revenue_all"]
AFTER_R = [f"{c}_after_r" for c in REVENUE]
MINUS = ["revenue_90_after_r_minus", "revenue_180_after_r_minus", "revenue_365_after_r_minus", "revenue_all_after_r_minus"]


# --- reinstall stream --------------------------------------------------------------------------

def unified_return_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Paid, organic and reattributed retargeting reinstalls in one stream (event-day rule)."""
    return stages(spark, root).return_stream("event").select(
        "app_short", "customer_user_id", "country_code", "media_source", "install_time", "type"
    )


def stream_sql(apps, start: str, end: str, basis: str, campaign: bool = False, month: bool = False) -> str:
    """SQL of the unified stream with its feed name and, if asked, its campaign or delivery month, for either date rule."""
    def branch(table, tag, feed, retarget):
        ev = parse_sql("event_time")
        inst = ev if retarget else parse_sql("install_time")
        extra = " AND retargeting_conversion_type = 'reattribution' AND event_name = 'install'" if retarget else ""
        basis_ts = inst if basis == "install" else ev
        cond = f"CAST({basis_ts} AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'"
        if basis == "install":
            cond += f" AND month = date_trunc('month', CAST({basis_ts} AS DATE))"
        else:
            cond += f" AND month BETWEEN date_trunc('month', DATE '{start}') AND date_trunc('month', DATE '{end}')"
        return (
            f"SELECT app_short, customer_user_id, country_code, media_source, {inst} AS install_time, "
            f"'{tag}' AS type, '{feed}' AS feed{', campaign' if campaign else ''}{', month' if month else ''} FROM {table} WHERE app_short IN {in_list(apps)} AND {cond}{extra}"
        )
    return " UNION ALL ".join(
        [
            branch("paid_reinstalls", "paid", "paid", False),
            branch("organic_reinstalls", "organic", "organic", False),
            branch("retargeting_conversions", "paid", "retargeting", True),
        ]
    )


STREAM_EVENT_CTE = stream_sql(MART_APPS, "2021-01-01", "2023-10-31", "event")

UNIFIED_RETURN_FEEDS_SQL = f"""
SELECT app_short, customer_user_id, country_code, media_source, install_time, type
FROM ({STREAM_EVENT_CTE}) s
"""


def first_return_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Each user's earliest reinstall per app and calendar day."""
    return ret.first_per_day(stages(spark, root).return_stream("event"), per_app=True)


FIRST_RETURN_PER_DAY_SQL = f"""
SELECT app_short, customer_user_id, install_date, install_time, country_code, media_source, type FROM (
  SELECT *, CAST(install_time AS DATE) AS install_date,
    row_number() OVER (PARTITION BY app_short, customer_user_id, CAST(install_time AS DATE)
      ORDER BY install_time ASC NULLS LAST, app_short ASC NULLS LAST, country_code ASC NULLS LAST,
               media_source ASC NULLS LAST, type ASC NULLS LAST) AS rn
  FROM ({STREAM_EVENT_CTE}) s) x
WHERE rn = 1
"""


def snapshot_last_active(spark: SparkSession, root: str) -> DataFrame:
    """Midnight activity snapshots per app and day, with last-active timestamps."""
    s = stages(spark, root)
    c = s.config
    return ret.snapshot_last_active(s.inputs.activity_snapshots, s.inputs.app_registry, c.backfill_start, c.backfill_end)


def _snapshot_sql(start: str, end: str) -> str:
    return f"""
SELECT r.app_short, CAST(DATE '1970-01-01' + CAST(s.hour // 86400 AS INTEGER) AS DATE) AS day, s.event_user,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(s.last_active // 1000) AS last_active
FROM activity_snapshots s JOIN app_registry r ON s.project_id = r.project_id
WHERE s.hour % 86400 = 0
  AND DATE '1970-01-01' + CAST(s.hour // 86400 AS INTEGER) BETWEEN DATE '{start}' AND DATE '{end}'
"""


SNAPSHOT_LAST_ACTIVE_SQL = _snapshot_sql("2021-01-01", "2023-09-30")

def known_returns_sql(apps, start: str, end: str) -> str:
    """Known returns for ``apps`` and days ``start..end`` as SQL."""
    return f"""
SELECT DISTINCT f.app_short, f.customer_user_id AS user_id, f.install_date, f.install_time, f.country_code,
       f.media_source, l.last_active
FROM (
  SELECT * FROM (
    SELECT *, CAST(install_time AS DATE) AS install_date,
      row_number() OVER (PARTITION BY app_short, customer_user_id, CAST(install_time AS DATE)
        ORDER BY install_time ASC NULLS LAST, country_code ASC NULLS LAST, media_source ASC NULLS LAST) AS rn
    FROM ({stream_sql(apps, start, end, "install")}) s) x
  WHERE rn = 1) f
JOIN ({_snapshot_sql(start, end)}) l
  ON f.app_short = l.app_short AND f.customer_user_id = l.event_user AND f.install_date = l.day
"""


KNOWN_RETURNS_CTE = known_returns_sql(BACKFILL_APPS, "2021-01-01", "2023-09-30")

KNOWN_RETURNS_BACKFILL_SQL = KNOWN_RETURNS_CTE

LOST_RETURNS_CTE = f"""
SELECT f.app_short, f.customer_user_id AS user_id, f.install_date, f.install_time, f.country_code, f.media_source,
       CAST(f.install_date - INTERVAL 181 DAY AS TIMESTAMP) AS last_active
FROM (
  SELECT * FROM (
    SELECT *, CAST(install_time AS DATE) AS install_date,
      row_number() OVER (PARTITION BY customer_user_id, CAST(install_time AS DATE)
        ORDER BY install_time ASC NULLS LAST, app_short ASC NULLS LAST, country_code ASC NULLS LAST,
                 media_source ASC NULLS LAST, type ASC NULLS LAST) AS rn
    FROM ({STREAM_EVENT_CTE}) s) x
  WHERE rn = 1) f
JOIN user_ids i ON f.customer_user_id = i.user_id
WHERE NOT EXISTS (SELECT 1 FROM ({KNOWN_RETURNS_CTE}) k WHERE k.user_id = f.customer_user_id AND k.app_short = f.app_short)
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = f.customer_user_id)
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.player_id = i.player_id)
"""

LOST_RETURNS_BUILD_SQL = LOST_RETURNS_CTE

def timeline_sql(through: str | None = None, as_of: str = "2023-12-01", hidden: str = "hidden_returns") -> str:
    """The return timeline as SQL, optionally from the tagged rows dated up to ``through`` only."""
    cut = f"WHERE install_date <= DATE '{through}'" if through else ""
    return f"""
SELECT app_short, user_id, install_date, install_time, country_code, media_source, last_active, switch_date, reinstall_type
FROM (
  SELECT *, row_number() OVER (PARTITION BY app_short, user_id, install_date ORDER BY seq) AS day_rank
  FROM (
    SELECT *, coalesce(lead(install_time) OVER w, TIMESTAMP '{as_of} 00:00:00') AS switch_date,
           row_number() OVER w AS seq
    FROM (SELECT * FROM (
      SELECT *, 'normal' AS reinstall_type FROM ({KNOWN_RETURNS_CTE}) k
      UNION ALL SELECT *, 'hidden' FROM {hidden}
      UNION ALL SELECT *, 'lost' FROM ({LOST_RETURNS_CTE}) l
      UNION ALL SELECT *, 're-engagement' FROM reengagements_attributed
      UNION ALL SELECT *, 're-engagement' FROM reengagements_network) s {cut}) t
    WINDOW w AS (PARTITION BY user_id, app_short ORDER BY install_time ASC NULLS LAST, install_date ASC NULLS LAST,
                 country_code ASC NULLS LAST, media_source ASC NULLS LAST, last_active ASC NULLS LAST,
                 reinstall_type ASC NULLS LAST)) a) b
WHERE day_rank = 1
"""


TIMELINE_CTE = timeline_sql()

RETURN_TIMELINE_BUILD_SQL = TIMELINE_CTE


# --- installs and revenue ----------------------------------------------------------------------

def first_installs(spark: SparkSession, root: str) -> DataFrame:
    """All-time first install per (app, user) with a known partner."""
    return stages(spark, root).first_installs


FIRST_INSTALLS_CTE = f"""
SELECT app_short, user_id, player_id, install_datetime, media_source FROM (
  SELECT u.app_short, u.user_id, u.player_id, u.install_datetime, p.media_source,
    row_number() OVER (PARTITION BY u.app_short, u.user_id
      ORDER BY u.install_datetime ASC NULLS LAST, u.player_id ASC NULLS LAST, p.media_source ASC NULLS LAST) AS rn
  FROM users u JOIN partners p ON u.partner_id = p.partner_id
  WHERE u.app_short IN {in_list(MART_APPS)}) x
WHERE rn = 1
"""

FIRST_INSTALLS_SQL = FIRST_INSTALLS_CTE


def install_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Earliest in-range install per (app, user) with its revenue at each horizon."""
    df = stages(spark, root).install_revenue
    return df.select(
        "app_short", "user_id", "install_date", "country_code", "media_source", "install_type", "reinstall_type",
        *money(*REVENUE),
    )


INSTALL_REVENUE_CTE = f"""
SELECT * FROM (
  SELECT u.app_short, u.user_id, u.install_datetime, CAST(u.install_datetime AS DATE) AS install_date,
    u.country AS country_code, p.media_source, 'install' AS install_type, 'install' AS reinstall_type,
    sum(CASE WHEN date_diff('day', CAST(u.install_datetime AS DATE), CAST(pp.created AS DATE)) < 7 THEN pp.revenue_usd END) AS revenue_7,
    sum(CASE WHEN date_diff('day', CAST(u.install_datetime AS DATE), CAST(pp.created AS DATE)) < 30 THEN pp.revenue_usd END) AS revenue_30,
    sum(CASE WHEN date_diff('day', CAST(u.install_datetime AS DATE), CAST(pp.created AS DATE)) < 90 THEN pp.revenue_usd END) AS revenue_90,
    sum(CASE WHEN date_diff('day', CAST(u.install_datetime AS DATE), CAST(pp.created AS DATE)) < 180 THEN pp.revenue_usd END) AS revenue_180,
    sum(CASE WHEN date_diff('day', CAST(u.install_datetime AS DATE), CAST(pp.created AS DATE)) < 365 THEN pp.revenue_usd END) AS revenue_365,
    sum(pp.revenue_usd) AS revenue_all,
    row_number() OVER (PARTITION BY u.app_short, u.user_id
      ORDER BY u.install_datetime ASC NULLS LAST, u.country ASC NULLS LAST, p.media_source ASC NULLS LAST) AS rn
  FROM users u
  JOIN partners p ON u.partner_id = p.partner_id
  LEFT JOIN purchases pp ON u.app_short = pp.app_short AND u.player_id = pp.player_id
  WHERE u.app_short IN {in_list(MART_APPS)}
    AND CAST(u.install_datetime AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2023-10-31'
  GROUP BY u.app_short, u.user_id, u.install_datetime, u.country, p.media_source) x
WHERE rn = 1
"""

INSTALL_REVENUE_SQL = f"""
SELECT app_short, user_id, install_date, country_code, media_source, install_type, reinstall_type,
  CAST(revenue_7 AS DOUBLE) AS revenue_7, CAST(revenue_30 AS DOUBLE) AS revenue_30, CAST(revenue_90 AS DOUBLE) AS revenue_90,
  CAST(revenue_180 AS DOUBLE) AS revenue_180, CAST(revenue_365 AS DOUBLE) AS revenue_365, CAST(revenue_all AS DOUBLE) AS revenue_all
FROM ({INSTALL_REVENUE_CTE}) ir
"""


def qualified_returns(spark: SparkSession, root: str) -> DataFrame:
    """Timeline returns that earn revenue, with player id and dormancy bucket."""
    return stages(spark, root).qualified_returns


QUALIFIED_CTE = f"""
SELECT t.app_short, t.user_id, t.install_date, t.install_time, t.country_code,
  CASE WHEN t.media_source = 'restricted' THEN 'Facebook Ads' ELSE t.media_source END AS media_source,
  CASE
    WHEN date_diff('day', CAST(t.last_active AS DATE), CAST(t.install_time AS DATE)) BETWEEN 30 AND 59 THEN '30-59'
    WHEN date_diff('day', CAST(t.last_active AS DATE), CAST(t.install_time AS DATE)) BETWEEN 60 AND 89 THEN '60-89'
    WHEN date_diff('day', CAST(t.last_active AS DATE), CAST(t.install_time AS DATE)) BETWEEN 90 AND 179 THEN '90-179'
    WHEN date_diff('day', CAST(t.last_active AS DATE), CAST(t.install_time AS DATE)) >= 180 THEN '180+'
  END AS install_type,
  t.reinstall_type, t.switch_date, coalesce(f.player_id, i.player_id) AS player_id,
  CAST(f.install_datetime AS DATE) AS first_install_date, f.media_source AS first_install_source
FROM ({TIMELINE_CTE}) t
JOIN user_ids i ON t.user_id = i.user_id AND t.app_short = i.app_short
LEFT JOIN ({FIRST_INSTALLS_CTE}) f ON t.app_short = f.app_short AND t.user_id = f.user_id
WHERE (t.reinstall_type IN ('normal', 'hidden')
       AND date_diff('day', CAST(t.last_active AS DATE), CAST(t.install_time AS DATE)) >= 30
       AND f.install_datetime <= t.install_time)
   OR (t.reinstall_type = 'lost' AND f.user_id IS NULL)
"""

QUALIFIED_RETURNS_SQL = QUALIFIED_CTE


def return_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue credited to each qualified return, cut at the next event."""
    df = stages(spark, root).return_revenue
    return df.select(
        "app_short", "user_id", "install_date", "first_install_date", "country_code", "media_source",
        "first_install_source", "install_type", "reinstall_type", "switch_date", F.col("num").cast("int"),
        *money(*AFTER_R),
    )


def _after_r(n: int) -> str:
    return (
        f"sum(CASE WHEN date_diff('day', CAST(q.install_time AS DATE), CAST(pp.created AS DATE)) BETWEEN 0 AND {n} "
        f"AND pp.created < q.switch_date THEN pp.revenue_usd END) AS revenue_{n}_after_r"
    )


RETURN_REVENUE_CTE = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY app_short, user_id ORDER BY install_date ASC NULLS LAST) AS INTEGER) AS num
FROM (
  SELECT q.app_short, q.user_id, q.install_date, q.first_install_date, q.country_code, q.media_source,
    q.first_install_source, q.install_type, q.reinstall_type, q.switch_date,
    {_after_r(7)}, {_after_r(30)}, {_after_r(90)}, {_after_r(180)}, {_after_r(365)},
    sum(CASE WHEN pp.created BETWEEN q.install_time AND q.switch_date THEN pp.revenue_usd END) AS revenue_all_after_r
  FROM ({QUALIFIED_CTE}) q
  LEFT JOIN purchases pp ON q.app_short = pp.app_short AND q.player_id = pp.player_id
  GROUP BY ALL) g
"""

RETURN_REVENUE_SQL = f"""
SELECT app_short, user_id, install_date, first_install_date, country_code, media_source, first_install_source,
  install_type, reinstall_type, switch_date, num,
  {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in AFTER_R)}
FROM ({RETURN_REVENUE_CTE}) rr
"""


def install_overlap_minus(spark: SparkSession, root: str) -> DataFrame:
    """Each cohort install beside the revenue of the user's first qualifying return."""
    df = stages(spark, root).install_overlap
    return df.select("app_short", "user_id", "install_date", "first_return_date", *money(*MINUS))


OVERLAP_CTE = f"""
SELECT ir.*, rr.install_date AS first_return_date,
  rr.revenue_90_after_r AS revenue_90_after_r_minus, rr.revenue_180_after_r AS revenue_180_after_r_minus,
  rr.revenue_365_after_r AS revenue_365_after_r_minus, rr.revenue_all_after_r AS revenue_all_after_r_minus
FROM ({INSTALL_REVENUE_CTE}) ir
LEFT JOIN ({RETURN_REVENUE_CTE}) rr ON ir.app_short = rr.app_short AND ir.user_id = rr.user_id AND rr.num = 1
"""

INSTALL_OVERLAP_MINUS_SQL = f"""
SELECT app_short, user_id, install_date, first_return_date,
  {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in MINUS)}
FROM ({OVERLAP_CTE}) o
"""


def acquisition_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Cohort installs and qualified returns in one ledger."""
    df = stages(spark, root).acquisition_ledger
    return df.select(
        "app_short", "user_id", "install_date", "first_install_month", "country_code", "media_source",
        "install_type", "reinstall_type", *money(*REVENUE, *MINUS),
    )


LEDGER_CTE = f"""
SELECT app_short, user_id, install_date, CAST(date_trunc('month', install_date) AS DATE) AS first_install_month,
  country_code, media_source, install_type, reinstall_type,
  revenue_7, revenue_30, revenue_90, revenue_180, revenue_365, revenue_all,
  revenue_90_after_r_minus, revenue_180_after_r_minus, revenue_365_after_r_minus, revenue_all_after_r_minus
FROM ({OVERLAP_CTE}) o
UNION ALL
SELECT app_short, user_id, install_date, CAST(date_trunc('month', first_install_date) AS DATE),
  country_code, media_source, install_type, reinstall_type,
  revenue_7_after_r, revenue_30_after_r, revenue_90_after_r, revenue_180_after_r, revenue_365_after_r, revenue_all_after_r,
  0, 0, 0, 0
FROM ({RETURN_REVENUE_CTE}) rr
"""

ACQUISITION_LEDGER_SQL = f"""
SELECT app_short, user_id, install_date, first_install_month, country_code, media_source, install_type, reinstall_type,
  {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in REVENUE + MINUS)}
FROM ({LEDGER_CTE}) l
"""


def mart_sql(ledger_sql: str) -> str:
    def payers(col, name):
        return f"CAST(count(DISTINCT CASE WHEN {col} > 0 THEN user_id END) AS BIGINT) AS {name}"
    def total(col):
        return f"CAST(sum(coalesce({col}, 0)) AS DOUBLE) AS {col}"
    horizons = ["7", "30", "90", "180", "365", "all"]
    minus = ["90", "180", "365", "all"]
    return f"""
SELECT app_short, CAST(date_trunc('month', install_date) AS DATE) AS install_month, first_install_month,
  CASE WHEN country_code IN {in_list(KEPT_COUNTRIES)} THEN country_code ELSE 'Other' END AS country_code,
  CASE WHEN media_source IN {in_list(KEPT_SOURCES)} THEN media_source ELSE 'Other' END AS media_source,
  install_type, reinstall_type,
  CAST(count(DISTINCT CASE WHEN reinstall_type <> 'hidden' THEN user_id END) AS BIGINT) AS installs,
  {", ".join(payers(f"revenue_{h}", f"payers_{h}") for h in horizons)},
  {", ".join(total(f"revenue_{h}") for h in horizons)},
  {", ".join(payers(f"revenue_{h}_after_r_minus", f"payers_{h}_minus") for h in minus)},
  {", ".join(total(f"revenue_{h}_after_r_minus") for h in minus)}
FROM ({ledger_sql}) l
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""


COHORT_MART_BUILD_SQL = mart_sql(LEDGER_CTE)

INSTALL_COHORT_MART_SQL = mart_sql(f"""
SELECT app_short, user_id, install_date, CAST(date_trunc('month', install_date) AS DATE) AS first_install_month,
  country_code, media_source, install_type, reinstall_type,
  revenue_7, revenue_30, revenue_90, revenue_180, revenue_365, revenue_all,
  0 AS revenue_90_after_r_minus, 0 AS revenue_180_after_r_minus, 0 AS revenue_365_after_r_minus,
  0 AS revenue_all_after_r_minus
FROM ({INSTALL_REVENUE_CTE}) ir
""")


def install_cohort_mart(spark: SparkSession, root: str) -> DataFrame:
    """Install-only cohort mart."""
    return stages(spark, root).install_cohort_mart


def cohort_mart(spark: SparkSession, root: str) -> DataFrame:
    """The full cohort mart as a DataFrame (no table written)."""
    return stages(spark, root).cohort_mart


def known_returns(spark: SparkSession, root: str) -> DataFrame:
    """Known returns for the default apps and days, as a DataFrame (no table written)."""
    return stages(spark, root).known_returns


def lost_returns(spark: SparkSession, root: str) -> DataFrame:
    """Lost returns as a DataFrame (no table written)."""
    return stages(spark, root).lost_returns


def return_timeline(spark: SparkSession, root: str) -> DataFrame:
    """The merged return timeline as a DataFrame (no table written)."""
    return stages(spark, root).return_timeline
