"""Where purchases, returns and comebacks belong: jobs that account for every row of an input exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winback.functions import day_diff
from winback.functions.columns import SECONDS_PER_DAY
from winback.jobs.lifecycle import FIRST_INSTALLS_SQL, LEDGER_CTE, QUALIFIED_RETURNS_SQL, RETURN_TIMELINE_BUILD_SQL, UNIFIED_RETURN_FEEDS_SQL, mart_sql, stages
from winback.operators import cohorts
from winback.operators.purchases import dedup_purchases
from winback.plans.store import Warehouse

PLAYER = ["app_short", "player_id"]
UNIT = ["app_short", "user_id", "day"]


def return_segments(qualified: DataFrame) -> DataFrame:
    """Disjoint stretches of time of each (app, player) with the return that purchases in them belong to.

    Returns of one user never overlap, but users who share a player can.  Between two neighbouring
    starts or ends the same return wins: the latest started, then that of the smallest user id.
    """
    own = qualified.where("player_id is not null and install_time < switch_date").select(
        *PLAYER, "install_time", "switch_date", "user_id", "reinstall_type", "media_source", "install_date"
    ).distinct()
    edges = own.select(*PLAYER, F.explode(F.array("install_time", "switch_date")).alias("since")).distinct()
    edges = edges.withColumn("until", F.lead("since").over(Window.partitionBy(*PLAYER).orderBy("since")))
    first = Window.partitionBy(*PLAYER, "since").orderBy(F.col("install_time").desc(), "user_id", "reinstall_type", "media_source", "install_date")
    covered = edges.join(own, PLAYER).where("install_time <= since and since < switch_date")
    return covered.withColumn("rank", F.row_number().over(first)).where("rank = 1").drop("rank", "install_time", "switch_date")


def attributed_purchases(purchases: DataFrame, qualified: DataFrame, installs: DataFrame) -> DataFrame:
    """Each purchase once, with the return it followed, else the player's first install, else nobody.

    Segments are dealt by month, so a purchase meets only its own month's, and the purchases of
    one busy player are spread over many tasks.
    """
    month = lambda c: F.trunc(F.col(c).cast("date"), "month")
    months = F.explode(F.sequence(month("since"), month("until"), F.expr("interval 1 month")))
    segments = return_segments(qualified).select(*PLAYER, months.alias("month"), "since", "until", F.struct(
        F.col("reinstall_type").alias("credited_to"), "user_id", "media_source", F.col("install_date").alias("acquired_on")
    ).alias("return"))
    first = F.min(F.struct("install_datetime", "user_id", "media_source")).alias("first")
    firsts = installs.where("player_id is not null").groupBy(*PLAYER).agg(first).select(*PLAYER, F.struct(
        F.lit("install").alias("credited_to"), "first.user_id", "first.media_source", F.col("first.install_datetime").cast("date").alias("acquired_on")
    ).alias("install"))
    p, s = dedup_purchases(purchases).withColumn("month", month("created")).alias("p"), segments.alias("s")
    same = [F.col(f"p.{c}") == F.col(f"s.{c}") for c in [*PLAYER, "month"]]
    within = (F.col("p.created") >= F.col("s.since")) & (F.col("p.created") < F.col("s.until"))
    credited = p.join(s, [*same, within], "left").select("p.*", "s.return").join(firsts, PLAYER, "left")
    to = credited.withColumn("to", F.coalesce("return", "install"))
    return to.select(
        "purchase_id", "app_short", "created", "revenue_usd", F.coalesce("to.credited_to", F.lit("none")).alias("credited_to"), "to.user_id", "to.media_source", "to.acquired_on"
    )


def purchase_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Store and return every purchase with the return or install it is credited to, so revenue by source adds up."""
    st, warehouse = stages(spark, root), Warehouse.fresh(spark, "attribution")
    warehouse.replace("purchase_attribution", attributed_purchases(st.purchases, st.qualified_returns, st.first_installs))
    return warehouse.table("purchase_attribution")


PURCHASE_ATTRIBUTION_SQL = f"""
WITH q AS ({QUALIFIED_RETURNS_SQL}), f AS ({FIRST_INSTALLS_SQL}), p AS (SELECT DISTINCT purchase_id, app_short, player_id, created, revenue_usd FROM purchases),
r AS (SELECT p.purchase_id, q.reinstall_type, q.user_id, q.media_source, q.install_date,
        row_number() OVER (PARTITION BY p.purchase_id ORDER BY q.install_time DESC, q.user_id) AS n
      FROM p JOIN q ON p.app_short = q.app_short AND p.player_id = q.player_id AND q.install_time <= p.created AND p.created < q.switch_date),
i AS (SELECT *, row_number() OVER (PARTITION BY app_short, player_id ORDER BY install_datetime, user_id) AS n FROM f)
SELECT p.purchase_id, p.app_short, p.created, p.revenue_usd,
  CASE WHEN r.purchase_id IS NOT NULL THEN r.reinstall_type WHEN i.user_id IS NOT NULL THEN 'install' ELSE 'none' END AS credited_to,
  CASE WHEN r.purchase_id IS NOT NULL THEN r.user_id ELSE i.user_id END AS user_id,
  CASE WHEN r.purchase_id IS NOT NULL THEN r.media_source ELSE i.media_source END AS media_source,
  CASE WHEN r.purchase_id IS NOT NULL THEN r.install_date ELSE CAST(i.install_datetime AS DATE) END AS acquired_on
FROM p LEFT JOIN r ON r.purchase_id = p.purchase_id AND r.n = 1
LEFT JOIN i ON i.app_short = p.app_short AND i.player_id = p.player_id AND i.n = 1
"""


def heavy_players(purchases: DataFrame, percent: int = 1) -> DataFrame:
    """(app_short, player_id) of players with at least ``percent`` of an app's purchases: test accounts and bots."""
    counts = dedup_purchases(purchases).where("player_id is not null").groupBy(*PLAYER).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("app_short").agg(F.sum("n").alias("total"))
    return counts.join(totals, "app_short").where(F.col("n") * 100 >= F.col("total") * percent).select(*PLAYER)


def test_account_exclusion(spark: SparkSession, root: str) -> DataFrame:
    """Store and return the cohort mart without test accounts, with what they hold of each cohort."""
    st, warehouse = stages(spark, root), Warehouse.fresh(spark, "without_tests")
    c, i = st.config, st.inputs
    ids = i.users.select("app_short", "user_id", "player_id").unionByName(i.user_ids.select("app_short", "user_id", "player_id"))
    accounts = ids.join(heavy_players(st.purchases), PLAYER, "left_semi").select("app_short", "user_id").distinct()
    warehouse.replace("acquisition_ledger", st.acquisition_ledger)
    ledger = warehouse.table("acquisition_ledger")

    def mart(rows: DataFrame) -> DataFrame:
        return cohorts.cohort_mart(rows, c.kept_countries, c.kept_sources, c.horizons, c.minus_horizons)

    rest = mart(ledger.join(accounts, ["app_short", "user_id"], "left_anti"))
    removed = mart(ledger.join(accounts, ["app_short", "user_id"], "left_semi"))
    removed = removed.select(*cohorts.DIMENSIONS, *[F.col(m).alias(f"removed_{m}") for m in ("installs", "payers_all", "revenue_all")])
    # Each cohort has one row at most of either part, so the sums are those rows' own values.
    both = rest.unionByName(removed, allowMissingColumns=True)
    measures = [m for m in both.columns if m not in cohorts.DIMENSIONS]
    whole = both.groupBy(*cohorts.DIMENSIONS).agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(both.schema[m].dataType).alias(m) for m in measures])
    cents = F.round(F.col("revenue_all") + F.col("removed_revenue_all"), 2)
    warehouse.replace("cohort_mart_without_tests", whole.withColumn("removed_share", F.when(cents > 0, F.col("removed_revenue_all") / cents)))
    return warehouse.table("cohort_mart_without_tests")


_TEST_ACCOUNTS = """
(SELECT DISTINCT u.app_short, u.user_id FROM (SELECT app_short, user_id, player_id FROM users UNION ALL SELECT app_short, user_id, player_id FROM user_ids) u
 JOIN (SELECT app_short, player_id FROM (SELECT DISTINCT purchase_id, app_short, player_id FROM purchases WHERE player_id IS NOT NULL) p
       GROUP BY app_short, player_id QUALIFY count(*) * 100 >= sum(count(*)) OVER (PARTITION BY app_short)) h USING (app_short, player_id))
"""
_DIMENSIONS = ", ".join(cohorts.DIMENSIONS)
_SAME_COHORT = " AND ".join(f"w.{d} IS NOT DISTINCT FROM {{0}}.{d}" for d in cohorts.DIMENSIONS)
TEST_ACCOUNT_EXCLUSION_SQL = f"""
WITH l AS ({LEDGER_CTE}), w AS ({mart_sql("SELECT * FROM l")}),
k AS ({mart_sql(f"SELECT * FROM l WHERE (app_short, user_id) NOT IN {_TEST_ACCOUNTS}")}),
t AS ({mart_sql(f"SELECT * FROM l WHERE (app_short, user_id) IN {_TEST_ACCOUNTS}")})
SELECT {", ".join(f"w.{d}" for d in cohorts.DIMENSIONS)}, coalesce(COLUMNS(k.* EXCLUDE ({_DIMENSIONS})), 0), coalesce(t.installs, 0) AS removed_installs,
  coalesce(t.payers_all, 0) AS removed_payers_all, coalesce(t.revenue_all, 0) AS removed_revenue_all,
  CASE WHEN w.revenue_all > 0 THEN coalesce(t.revenue_all, 0) / w.revenue_all END AS removed_share
FROM w LEFT JOIN k ON {_SAME_COHORT.format("k")} LEFT JOIN t ON {_SAME_COHORT.format("t")}
"""


def return_attrition_report(spark: SparkSession, root: str) -> DataFrame:
    """What became of every reinstall in the feeds, by app, month and the first reason it was lost."""
    st = stages(spark, root)
    i = st.inputs
    stream = st.return_stream("event").where("customer_user_id is not null and install_time is not null")
    unit = stream.select("app_short", F.col("customer_user_id").alias("user_id"), F.col("install_time").cast("date").alias("day"), F.lit("unit").alias("mark"))
    counted = st.qualified_returns.select("app_short", "user_id", F.col("install_date").alias("day"), F.lit("counted").alias("mark"))
    mapped = i.user_ids.select("app_short", "user_id", F.lit(True).alias("mapped")).distinct()
    away = day_diff(F.col("install_time"), F.col("last_active"))
    reason = (
        F.when(F.col("reinstall_type") == "re-engagement", "re-engagement").when(F.col("mapped").isNull(), "no_mapping")
        .when(away.isNull() | (away < st.config.min_gap_days), "too_recent").otherwise("no_prior_install")
    )
    timeline = st.return_timeline.join(mapped, ["app_short", "user_id"], "left").select("app_short", "user_id", F.col("install_date").alias("day"), reason.alias("mark"))
    stamped = i.activity_snapshots.where(F.col("hour") % SECONDS_PER_DAY == 0).join(i.app_registry.select("project_id", "app_short"), "project_id")
    present = stamped.select("app_short", F.col("event_user").alias("user_id"), F.date_from_unix_date((F.col("hour") / SECONDS_PER_DAY).cast("int")).alias("day"), F.lit("present").alias("mark"))
    slices = present.select("app_short", "day", F.lit(True).alias("snapshot")).distinct()

    # All tables' marks of a (user, day) meet in one shuffle; repeats are combined before it.
    marks = unit.unionByName(counted).unionByName(timeline).unionByName(present)
    units = marks.groupBy(*UNIT).agg(F.collect_set("mark").alias("marks")).where(F.array_contains("marks", "unit")).join(slices, ["app_short", "day"], "left")
    has = lambda mark: F.array_contains("marks", mark)
    outcome = F.coalesce(*[F.when(has(m), m) for m in ("counted", "re-engagement", "no_mapping", "too_recent", "no_prior_install")],
        F.when(F.col("snapshot").isNull(), "no_snapshot"), F.when(~has("present"), "not_in_snapshot"), F.lit("not_loaded"))
    by_user = units.groupBy("app_short", F.trunc("day", "month").alias("month"), outcome.alias("outcome"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    return by_user.groupBy("app_short", "month", "outcome").agg(F.sum("n").alias("reinstalls"), F.count(F.lit(1)).alias("users"))


_MIDNIGHTS = "(SELECT DISTINCT a.app_short, s.event_user, CAST(make_timestamp(s.hour * 1000000) AS DATE) AS day FROM activity_snapshots s JOIN app_registry a USING (project_id) WHERE s.hour % 86400 = 0)"
RETURN_ATTRITION_REPORT_SQL = f"""
WITH t AS MATERIALIZED ({RETURN_TIMELINE_BUILD_SQL}), q AS ({QUALIFIED_RETURNS_SQL}), m AS MATERIALIZED {_MIDNIGHTS},
u AS (SELECT DISTINCT app_short, customer_user_id AS user_id, CAST(install_time AS DATE) AS day FROM ({UNIFIED_RETURN_FEEDS_SQL}) f
      WHERE customer_user_id IS NOT NULL AND install_time IS NOT NULL),
o AS (SELECT u.app_short, u.user_id, date_trunc('month', u.day) AS month, CASE
    WHEN (u.app_short, u.user_id, u.day) IN (SELECT (app_short, user_id, install_date) FROM q) THEN 'counted'
    WHEN t.reinstall_type = 're-engagement' THEN 're-engagement'
    WHEN t.user_id IS NOT NULL AND (u.app_short, u.user_id) NOT IN (SELECT (app_short, user_id) FROM user_ids) THEN 'no_mapping'
    WHEN t.user_id IS NOT NULL AND coalesce(date_diff('day', t.last_active, t.install_time), 0) < 30 THEN 'too_recent'
    WHEN t.user_id IS NOT NULL THEN 'no_prior_install'
    WHEN (u.app_short, u.day) NOT IN (SELECT (app_short, day) FROM m) THEN 'no_snapshot'
    WHEN (u.app_short, u.user_id, u.day) NOT IN (SELECT (app_short, event_user, day) FROM m) THEN 'not_in_snapshot'
    ELSE 'not_loaded' END AS outcome
  FROM u LEFT JOIN t ON t.app_short = u.app_short AND t.user_id = u.user_id AND t.install_date = u.day)
SELECT app_short, CAST(month AS DATE) AS month, outcome, count(*) AS reinstalls, count(DISTINCT user_id) AS users FROM o GROUP BY ALL
"""


def comebacks_without_return(active: DataFrame, timeline: DataFrame, min_gap_days: int = 30) -> DataFrame:
    """Active days after ``min_gap_days`` or more away with no return since the active day before.

    ``active`` holds (app_short, user_id, day).  Active days and returns are sorted together once for
    each user, so long histories are not compared pair by pair.
    """
    days = active.select(*UNIT, F.lit(1).alias("active")).distinct()
    returned = timeline.where("install_date is not null").select("app_short", "user_id", F.col("install_date").alias("day"), F.lit(0).alias("active"))
    history = Window.partitionBy("app_short", "user_id").orderBy("day", "active")
    before = history.rowsBetween(Window.unboundedPreceding, -1)
    last = lambda active: F.last(F.when(F.col("active") == active, F.col("day")), ignorenulls=True).over(before)
    seen = days.unionByName(returned.distinct()).withColumns({"previous_active_day": last(1), "returned": last(0)})
    gap = F.datediff("day", "previous_active_day")
    untracked = F.col("returned").isNull() | (F.col("returned") <= F.col("previous_active_day"))
    return seen.where((F.col("active") == 1) & (gap >= min_gap_days) & untracked).select(
        "app_short", "user_id", F.col("day").alias("active_day"), "previous_active_day", gap.alias("gap_days")
    )


def untracked_comebacks(spark: SparkSession, root: str) -> DataFrame:
    """Users who were active again after a month or more away, although no feed reported a return."""
    st = stages(spark, root)
    apps = st.inputs.app_registry.select("project_id", "app_short")
    day = F.date_from_unix_date(F.floor(F.col("last_active") / (SECONDS_PER_DAY * 1000)).cast("int"))
    active = st.inputs.activity_snapshots.where("last_active is not null").join(apps, "project_id").select("app_short", F.col("event_user").alias("user_id"), day.alias("day"))
    return comebacks_without_return(active, st.return_timeline, st.config.min_gap_days)


UNTRACKED_COMEBACKS_SQL = f"""
WITH t AS MATERIALIZED ({RETURN_TIMELINE_BUILD_SQL}),
a AS (SELECT DISTINCT r.app_short, s.event_user AS user_id, CAST(make_timestamp(s.last_active * 1000) AS DATE) AS day
      FROM activity_snapshots s JOIN app_registry r USING (project_id) WHERE s.last_active IS NOT NULL),
g AS (SELECT *, lag(day) OVER (PARTITION BY app_short, user_id ORDER BY day) AS previous FROM a)
SELECT app_short, user_id, day AS active_day, previous AS previous_active_day, day - previous AS gap_days FROM g
WHERE day - previous >= 30 AND NOT EXISTS (SELECT 1 FROM t WHERE t.app_short = g.app_short AND t.user_id = g.user_id AND t.install_date > g.previous AND t.install_date <= g.day)
"""
