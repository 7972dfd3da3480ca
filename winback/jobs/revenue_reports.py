"""Revenue reports over purchases and cohort installs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winback.functions import asc_last, month_start
from winback.jobs.lifecycle import FIRST_INSTALLS_CTE, INSTALL_REVENUE_CTE, RETURN_REVENUE_CTE, stages
from winback.operators.purchases import dedup_purchases
from winback.operators.ranking import rank_within_groups, top_k_per_group
from winback.operators.revenue import install_records_in_range, purchase_days
from winback.sources import Inputs



def daily_revenue_frame(purchases: DataFrame) -> DataFrame:
    """Gross, refunds, net, purchase count and payers per (app, purchase day)."""
    p = dedup_purchases(purchases).where(F.col("created").isNotNull())
    zero = F.lit(0).cast("decimal(38,2)")
    return p.groupBy("app_short", F.col("created").cast("date").alias("day")).agg(
        F.coalesce(F.sum(F.when(F.col("revenue_usd") > 0, F.col("revenue_usd"))), zero).cast("double").alias("gross"),
        F.coalesce(F.sum(F.when(F.col("revenue_usd") < 0, F.col("revenue_usd"))), zero).cast("double").alias("refunds"),
        F.coalesce(F.sum(F.col("revenue_usd")), zero).cast("double").alias("net"),
        F.count(F.when(F.col("revenue_usd") > 0, 1)).alias("purchases"),
        F.count_distinct(F.when(F.col("revenue_usd") > 0, F.col("player_id"))).alias("payers"),
    )


DAILY_REVENUE_SQL = """
SELECT app_short, CAST(created AS DATE) AS day,
  CAST(coalesce(sum(revenue_usd) FILTER (WHERE revenue_usd > 0), 0) AS DOUBLE) AS gross,
  CAST(coalesce(sum(revenue_usd) FILTER (WHERE revenue_usd < 0), 0) AS DOUBLE) AS refunds,
  CAST(coalesce(sum(revenue_usd), 0) AS DOUBLE) AS net,
  count(*) FILTER (WHERE revenue_usd > 0) AS purchases,
  count(DISTINCT CASE WHEN revenue_usd > 0 THEN player_id END) AS payers
FROM (SELECT DISTINCT * FROM purchases) p WHERE created IS NOT NULL GROUP BY 1, 2
"""


def refund_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly refund count, refunded amount and refund rate per app."""
    p = dedup_purchases(Inputs(spark, root).purchases).where(F.col("created").isNotNull() & F.col("revenue_usd").isNotNull())
    zero = F.lit(0).cast("decimal(38,2)")
    out = p.groupBy("app_short", month_start("created").alias("month")).agg(
        F.count(F.when(F.col("revenue_usd") < 0, 1)).alias("refund_count"),
        F.coalesce(F.abs(F.sum(F.when(F.col("revenue_usd") < 0, F.col("revenue_usd")))), zero).alias("_refund"),
        F.coalesce(F.sum(F.when(F.col("revenue_usd") > 0, F.col("revenue_usd"))), zero).alias("_gross"),
    )
    return out.select(
        "app_short",
        "month",
        "refund_count",
        F.col("_refund").cast("double").alias("refund_amount"),
        F.col("_gross").cast("double").alias("gross"),
        F.when(F.col("_gross") != 0, F.col("_refund").cast("double") / F.col("_gross").cast("double")).alias("refund_rate"),
    )


REFUND_SUMMARY_SQL = """
SELECT app_short, month, refund_count, CAST(refund_amount AS DOUBLE) AS refund_amount, CAST(gross AS DOUBLE) AS gross,
  CASE WHEN gross <> 0 THEN CAST(refund_amount AS DOUBLE) / CAST(gross AS DOUBLE) END AS refund_rate
FROM (
  SELECT app_short, CAST(date_trunc('month', created) AS DATE) AS month,
    count(*) FILTER (WHERE revenue_usd < 0) AS refund_count,
    coalesce(abs(sum(revenue_usd) FILTER (WHERE revenue_usd < 0)), 0) AS refund_amount,
    coalesce(sum(revenue_usd) FILTER (WHERE revenue_usd > 0), 0) AS gross
  FROM (SELECT DISTINCT * FROM purchases) p WHERE created IS NOT NULL AND revenue_usd IS NOT NULL GROUP BY 1, 2) x
"""


def player_net(purchases: DataFrame) -> DataFrame:
    """Net revenue and purchase count per (app, player), over deduplicated purchases."""
    p = dedup_purchases(purchases).where(F.col("player_id").isNotNull() & F.col("revenue_usd").isNotNull())
    return p.groupBy("app_short", "player_id").agg(F.sum(F.col("revenue_usd")).alias("net"), F.count(F.lit(1)).alias("purchases"))


def top_payers(spark: SparkSession, root: str) -> DataFrame:
    """The hundred highest-spending players of each app by net revenue."""
    nets = player_net(Inputs(spark, root).purchases)
    ranked = top_k_per_group(
        nets, ["app_short"], [F.col("net").desc(), F.col("player_id").asc()], 100, salt_cols=["player_id"]
    )
    return ranked.select(
        "app_short", F.col("rank").cast("int"), "player_id", F.col("net").cast("double").alias("net_revenue"), "purchases"
    )


TOP_PAYERS_SQL = """
SELECT app_short, CAST(rank AS INTEGER) AS rank, player_id, CAST(net AS DOUBLE) AS net_revenue, purchases FROM (
  SELECT *, row_number() OVER (PARTITION BY app_short ORDER BY net DESC, player_id ASC) AS rank FROM (
    SELECT app_short, player_id, sum(revenue_usd) AS net, count(*) AS purchases
    FROM (SELECT DISTINCT * FROM purchases) p WHERE player_id IS NOT NULL AND revenue_usd IS NOT NULL GROUP BY 1, 2) a) b
WHERE rank <= 100
"""


def revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Share of each app's net revenue earned from its top one percent of payers."""
    payers = player_net(Inputs(spark, root).purchases).where(F.col("net") > 0)
    ranked = rank_within_groups(payers, ["app_short"], [F.col("net").desc(), F.col("player_id").asc()])
    per_app = payers.groupBy("app_short").agg(
        F.count(F.lit(1)).alias("payers"), F.sum("net").alias("payer_revenue")
    ).withColumn("top_k", F.ceil(F.col("payers") / F.lit(100)).cast("long"))
    top = (
        ranked.join(per_app.select("app_short", "top_k"), "app_short")
        .where(F.col("rank") <= F.col("top_k"))
        .groupBy("app_short")
        .agg(F.sum("net").alias("top_net"))
    )
    return per_app.join(top, "app_short", "left").select(
        "app_short",
        "payers",
        F.col("payer_revenue").cast("double").alias("payer_revenue"),
        "top_k",
        (F.coalesce(F.col("top_net"), F.lit(0)).cast("double") / F.col("payer_revenue").cast("double")).alias("top_share"),
    )


REVENUE_CONCENTRATION_SQL = """
WITH n AS (
  SELECT app_short, player_id, sum(revenue_usd) AS net
  FROM (SELECT DISTINCT * FROM purchases) p WHERE player_id IS NOT NULL AND revenue_usd IS NOT NULL GROUP BY 1, 2
  HAVING sum(revenue_usd) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY app_short ORDER BY net DESC, player_id) AS rk,
             count(*) OVER (PARTITION BY app_short) AS payers FROM n)
SELECT app_short, max(payers) AS payers, CAST(sum(net) AS DOUBLE) AS payer_revenue,
  CAST(ceil(max(payers) / 100.0) AS BIGINT) AS top_k,
  CAST(sum(net) FILTER (WHERE rk <= ceil(payers / 100.0)) AS DOUBLE) / CAST(sum(net) AS DOUBLE) AS top_share
FROM r GROUP BY app_short
"""


def top_sources_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The three media sources with the most lifetime cohort revenue per app and install month."""
    ir = stages(spark, root).install_revenue
    per_source = ir.groupBy("app_short", month_start("install_date").alias("install_month"), "media_source").agg(
        F.sum(F.coalesce(F.col("revenue_all"), F.lit(0))).alias("_rev"), F.count(F.lit(1)).alias("installs")
    )
    w = Window.partitionBy("app_short", "install_month").orderBy(F.col("_rev").desc(), F.col("media_source").asc_nulls_last())
    return (
        per_source.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= 3)
        .select(
            "app_short", "install_month", F.col("rank").cast("int"), "media_source",
            F.col("_rev").cast("double").alias("revenue_all"), "installs",
        )
    )


TOP_SOURCES_BY_REVENUE_SQL = f"""
SELECT app_short, install_month, CAST(rank AS INTEGER) AS rank, media_source, CAST(rev AS DOUBLE) AS revenue_all, installs
FROM (
  SELECT *, row_number() OVER (PARTITION BY app_short, install_month ORDER BY rev DESC, media_source ASC NULLS LAST) AS rank
  FROM (SELECT app_short, CAST(date_trunc('month', install_date) AS DATE) AS install_month, media_source,
          sum(coalesce(revenue_all, 0)) AS rev, count(*) AS installs
        FROM ({INSTALL_REVENUE_CTE}) ir GROUP BY 1, 2, 3) a) b
WHERE rank <= 3
"""


def revenue_by_source_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue credited to the media source of the paying player's first install."""
    s = stages(spark, root)
    p = dedup_purchases(s.inputs.purchases).where(F.col("created").isNotNull() & F.col("revenue_usd").isNotNull())
    per_player_month = p.groupBy("app_short", "player_id", month_start("created").alias("month")).agg(
        F.sum(F.col("revenue_usd")).alias("_rev"), F.max(F.col("revenue_usd") > 0).alias("_paid")
    )
    w = Window.partitionBy("app_short", "player_id").orderBy(*asc_last("install_datetime", "user_id"))
    credit = (
        s.first_installs.where(F.col("player_id").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("app_short", "player_id", F.col("media_source").alias("_source"), F.lit(True).alias("_found"))
    )
    credited = per_player_month.join(credit, ["app_short", "player_id"], "left").withColumn(
        "media_source", F.when(F.col("_found"), F.col("_source")).otherwise(F.lit("unattributed"))
    )
    return credited.groupBy("app_short", "month", "media_source").agg(
        F.sum("_rev").cast("double").alias("revenue"),
        F.count(F.when(F.col("_paid") & F.col("player_id").isNotNull(), 1)).alias("payers"),
    )


REVENUE_BY_SOURCE_MONTH_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM purchases),
c AS (SELECT app_short, player_id, media_source FROM (
        SELECT *, row_number() OVER (PARTITION BY app_short, player_id ORDER BY install_datetime ASC NULLS LAST, user_id ASC NULLS LAST) AS rn
        FROM ({FIRST_INSTALLS_CTE}) f WHERE player_id IS NOT NULL) x WHERE rn = 1)
SELECT p.app_short, CAST(date_trunc('month', p.created) AS DATE) AS month,
  CASE WHEN c.app_short IS NULL THEN 'unattributed' ELSE c.media_source END AS media_source,
  CAST(sum(p.revenue_usd) AS DOUBLE) AS revenue,
  count(DISTINCT CASE WHEN p.revenue_usd > 0 THEN p.player_id END) AS payers
FROM p LEFT JOIN c ON p.app_short = c.app_short AND p.player_id = c.player_id
WHERE p.created IS NOT NULL AND p.revenue_usd IS NOT NULL
GROUP BY 1, 2, 3
"""


LTV_DAYS = 365


def ltv_curve(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative revenue of each monthly install cohort for day offsets 0..364."""
    s = stages(spark, root)
    c = s.config
    members = s.install_revenue.select("app_short", "user_id", "install_datetime", "country_code", "media_source")
    records = install_records_in_range(s.inputs.users, s.inputs.partners, c.apps, c.start, c.end)
    keys = ["app_short", "user_id", "install_datetime", "country_code", "media_source"]
    # The cohort member's own records: its chosen (app, user, time, country, source) group.
    member_players = (
        records.alias("r")
        .join(members.alias("m"), [F.col(f"r.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys], "left_semi")
        .select("app_short", "user_id", "player_id", "install_datetime")
        .where(F.col("player_id").isNotNull())
        .distinct()
    )
    cohort = members.select(
        "app_short", "user_id", month_start("install_datetime").alias("install_month"), "install_datetime"
    )
    sizes = cohort.groupBy("app_short", "install_month").agg(F.count(F.lit(1)).alias("installs"))
    offset = F.datediff(F.col("day"), F.col("install_datetime").cast("date"))
    daily = purchase_days(s.inputs.purchases).where(F.col("day").isNotNull())
    contributions = (
        member_players.join(daily, ["app_short", "player_id"])
        .where(offset < LTV_DAYS)
        .groupBy("app_short", month_start("install_datetime").alias("install_month"), F.greatest(offset, F.lit(0)).alias("day_offset"))
        .agg(F.sum("revenue").alias("_rev"))
    )
    grid = sizes.select(
        "app_short", "install_month", "installs", F.explode(F.sequence(F.lit(0), F.lit(LTV_DAYS - 1))).alias("day_offset")
    )
    w = Window.partitionBy("app_short", "install_month").orderBy("day_offset").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(contributions, ["app_short", "install_month", "day_offset"], "left")
        .withColumn("cumulative_revenue", F.coalesce(F.sum("_rev").over(w), F.lit(0)).cast("double"))
        .select("app_short", "install_month", "day_offset", "installs", "cumulative_revenue")
    )


LTV_CURVE_SQL = f"""
WITH m AS (SELECT app_short, user_id, install_datetime, country_code, media_source FROM ({INSTALL_REVENUE_CTE}) ir),
mp AS (SELECT DISTINCT u.app_short, u.user_id, u.player_id, u.install_datetime
       FROM users u JOIN partners p ON u.partner_id = p.partner_id
       JOIN m ON u.app_short = m.app_short AND u.user_id = m.user_id AND u.install_datetime = m.install_datetime
         AND u.country IS NOT DISTINCT FROM m.country_code AND p.media_source IS NOT DISTINCT FROM m.media_source
       WHERE u.player_id IS NOT NULL),
sizes AS (SELECT app_short, CAST(date_trunc('month', install_datetime) AS DATE) AS install_month, count(*) AS installs FROM m GROUP BY 1, 2),
offs AS (SELECT CAST(range AS INTEGER) AS day_offset FROM range(365)),
contrib AS (SELECT mp.app_short, CAST(date_trunc('month', mp.install_datetime) AS DATE) AS install_month,
              date_diff('day', CAST(mp.install_datetime AS DATE), CAST(pp.created AS DATE)) AS off, pp.revenue_usd
            FROM mp JOIN purchases pp ON mp.app_short = pp.app_short AND mp.player_id = pp.player_id
            WHERE pp.created IS NOT NULL)
SELECT s.app_short, s.install_month, o.day_offset, s.installs,
  CAST(coalesce((SELECT sum(c.revenue_usd) FROM contrib c WHERE c.app_short = s.app_short AND c.install_month = s.install_month
                 AND c.off <= o.day_offset), 0) AS DOUBLE) AS cumulative_revenue
FROM sizes s CROSS JOIN offs o
"""


def reactivation_payer_rate(spark: SparkSession, root: str) -> DataFrame:
    """How often qualified returns pay within 30 days, and how much, by app, return kind and days-away bucket."""
    rr = stages(spark, root).return_revenue
    zero = F.lit(0).cast("decimal(38,2)")
    out = rr.groupBy("app_short", "reinstall_type", "install_type").agg(
        F.count(F.lit(1)).alias("returns"),
        F.count(F.when(F.col("revenue_30_after_r") > 0, 1)).alias("payers_30"),
        F.sum(F.coalesce(F.col("revenue_30_after_r"), zero)).cast("double").alias("revenue_30"),
        F.sum(F.coalesce(F.col("revenue_all_after_r"), zero)).cast("double").alias("revenue_all"),
    )
    return out.select(
        "app_short", "reinstall_type", "install_type", "returns", "payers_30",
        (F.col("payers_30") / F.col("returns")).alias("payer_rate"), "revenue_30", "revenue_all",
    )


REACTIVATION_PAYER_RATE_SQL = f"""
SELECT app_short, reinstall_type, install_type, count(*) AS returns,
  count(*) FILTER (WHERE revenue_30_after_r > 0) AS payers_30,
  count(*) FILTER (WHERE revenue_30_after_r > 0) / count(*) AS payer_rate,
  CAST(sum(coalesce(revenue_30_after_r, 0)) AS DOUBLE) AS revenue_30,
  CAST(sum(coalesce(revenue_all_after_r, 0)) AS DOUBLE) AS revenue_all
FROM ({RETURN_REVENUE_CTE}) rr GROUP BY 1, 2, 3
"""


def source_switch_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Media sources that win back users, by the source of the users' first install, with the revenue they bring."""
    rr = stages(spark, root).return_revenue.where(F.col("reinstall_type").isin("normal", "hidden"))
    zero = F.lit(0).cast("decimal(38,2)")
    return rr.groupBy("app_short", "first_install_source", "media_source").agg(
        F.count(F.lit(1)).alias("returns"),
        F.count_distinct("user_id").alias("users"),
        F.sum(F.coalesce(F.col("revenue_all_after_r"), zero)).cast("double").alias("revenue_all"),
    )


SOURCE_SWITCH_MATRIX_SQL = f"""
SELECT app_short, first_install_source, media_source, count(*) AS returns, count(DISTINCT user_id) AS users,
  CAST(sum(coalesce(revenue_all_after_r, 0)) AS DOUBLE) AS revenue_all
FROM ({RETURN_REVENUE_CTE}) rr WHERE reinstall_type IN ('normal', 'hidden') GROUP BY 1, 2, 3
"""
