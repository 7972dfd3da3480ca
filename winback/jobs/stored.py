"""Jobs that write tables, each returning what it stored.

Every call works in a fresh warehouse under the session's shared folder
(``spark.checkpoint.dir``), so runs never interfere with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winback.config import DEFAULT
from winback.jobs.lifecycle import KNOWN_RETURNS_CTE
from winback.jobs.sqlparts import parse_sql
from winback.jobs.revenue_reports import daily_revenue_frame
from winback.operators.identity import identity_edges, identity_groups
from winback.plans import backfill as bf
from winback.plans import ingest, tables
from winback.plans.stages import Stages
from winback.plans.store import Warehouse
from winback.schemas import RETURN_LAYOUT
from winback.sources import Inputs

KNOWN_COLUMNS = RETURN_LAYOUT.fieldNames()


def load_known_returns(spark: SparkSession, root: str, warehouse: Warehouse) -> DataFrame:
    """Backfill ``known_returns`` for the default apps and days into ``warehouse``."""
    c = DEFAULT
    bf.backfill(Inputs(spark, root), warehouse, c.backfill_apps, c.backfill_start, c.backfill_end)
    return warehouse.table(bf.TABLE).select(*KNOWN_COLUMNS)


def known_returns_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Backfill known returns slice by slice into a partitioned table and return the table."""
    return load_known_returns(spark, root, Warehouse.fresh(spark, "known_returns"))


def lost_returns_build(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of ``lost_returns``; the known returns it excludes are computed in the same plan."""
    wh = Warehouse.fresh(spark, "lost_returns")
    return tables.build_lost_returns(Stages(Inputs(spark, root), DEFAULT), wh).select(*KNOWN_COLUMNS)


def known_returns_switch_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """Load ``known_returns``, then rewrite it in place with switch dates."""
    wh = Warehouse.fresh(spark, "known_switch")
    load_known_returns(spark, root, wh)
    return tables.switch_rewrite(wh, bf.TABLE, DEFAULT.as_of)


def switch_sql(source: str) -> str:
    """Switch dates over a return table given as SQL: next row's time in the user's app, else the as-of date."""
    return f"""
SELECT DISTINCT *, coalesce(lead(install_time) OVER (PARTITION BY user_id, app_short
    ORDER BY install_time ASC NULLS LAST, install_date ASC NULLS LAST, country_code ASC NULLS LAST,
             media_source ASC NULLS LAST, last_active ASC NULLS LAST), TIMESTAMP '2023-12-01 00:00:00') AS switch_date
FROM ({source}) r
"""


KNOWN_RETURNS_SWITCH_REWRITE_SQL = switch_sql(KNOWN_RETURNS_CTE)


def reengagement_network_switch_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """Copy the network re-engagement feed into the warehouse, then rewrite it in place with switch dates."""
    wh = Warehouse.fresh(spark, "network_switch")
    tables.import_table(wh, "reengagements_network", Inputs(spark, root).reengagements_network)
    return tables.switch_rewrite(wh, "reengagements_network", DEFAULT.as_of)


REENGAGEMENT_NETWORK_SWITCH_REWRITE_SQL = switch_sql("SELECT * FROM reengagements_network")


def return_timeline_build(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of ``return_timeline``, clustered by user."""
    wh = Warehouse.fresh(spark, "timeline")
    return tables.build_timeline(Stages(Inputs(spark, root), DEFAULT), wh)


def cohort_mart_build(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of ``cohort_mart`` (and the ledger it is rolled up from)."""
    wh = Warehouse.fresh(spark, "cohort_mart")
    return tables.build_cohort_mart(Stages(Inputs(spark, root), DEFAULT), wh)


def lifecycle_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every lifecycle table from the raw inputs and return the cohort mart."""
    wh = Warehouse.fresh(spark, "refresh")
    return tables.refresh(Inputs(spark, root), wh, DEFAULT)


def raw_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed feeds: write valid rows and quarantine invalid ones; return every row as stored."""
    wh = Warehouse.fresh(spark, "ingest")
    ingest.ingest_feeds(Inputs(spark, root), wh)
    cols = ingest.TYPED_FEED.fieldNames()
    return wh.table("typed_feeds").select(*cols).unionByName(wh.table("feed_quarantine").select(*cols))


def _typed_feed_sql(feed: str, table: str, retarget: bool) -> str:
    it, et = parse_sql("install_time"), parse_sql("event_time")
    kind = "retargeting_conversion_type" if retarget else "CAST(NULL AS VARCHAR)"
    valid = (
        f"NOT ((install_time IS NOT NULL AND {it} IS NULL) OR (event_time IS NOT NULL AND {et} IS NULL)) "
        f"AND customer_user_id IS NOT NULL AND {et} IS NOT NULL"
    )
    return (
        f"SELECT '{feed}' AS feed, app_short, customer_user_id, attribution_id, event_name, {kind} AS retargeting_conversion_type, "
        f"install_time, event_time, {it} AS install_ts, {et} AS event_ts, country_code, media_source, campaign, month, "
        f"{valid} AS valid FROM {table}"
    )


RAW_FEED_INGEST_SQL = " UNION ALL ".join(
    [
        _typed_feed_sql("paid", "paid_reinstalls", False),
        _typed_feed_sql("organic", "organic_reinstalls", False),
        _typed_feed_sql("retargeting", "retargeting_conversions", True),
    ]
)


def purchase_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Write the deduplicated purchases table and return it."""
    return ingest.store_deduplicated_purchases(Inputs(spark, root), Warehouse.fresh(spark, "purchases"))


def input_partition_build(spark: SparkSession, root: str) -> DataFrame:
    """Store feeds, snapshots and purchases in partitions and count the rows of each."""
    return ingest.store_partitioned_inputs(Inputs(spark, root), Warehouse.fresh(spark, "partitioned_inputs"))


INPUT_PARTITION_BUILD_SQL = """
SELECT 'paid_reinstalls' AS table_name, CAST(NULL AS INT) AS project_id, month AS day, count(*) AS row_count FROM paid_reinstalls GROUP BY ALL
UNION ALL SELECT 'organic_reinstalls', NULL, month, count(*) FROM organic_reinstalls GROUP BY ALL
UNION ALL SELECT 'retargeting_conversions', NULL, month, count(*) FROM retargeting_conversions GROUP BY ALL
UNION ALL SELECT 'activity_snapshots', project_id, CAST(make_timestamp(hour * 1000000) AS DATE), count(*) FROM activity_snapshots GROUP BY ALL
UNION ALL SELECT 'purchases', NULL, CAST(received_at AS DATE), count(*) FROM purchases GROUP BY ALL
"""

PURCHASE_DEDUP_SQL = "SELECT DISTINCT * FROM purchases"


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Write daily revenue per app, partitioned by month, and return it."""
    frame = daily_revenue_frame(Inputs(spark, root).purchases)
    return ingest.store_daily_revenue(frame, Warehouse.fresh(spark, "daily_revenue")).select(
        "app_short", "day", "gross", "refunds", "net", "purchases", "payers"
    )


def identity_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected user/player identities; writes the node-to-component table and returns it."""
    i = Inputs(spark, root)
    wh = Warehouse.fresh(spark, "identity")
    wh.replace("identity_components", identity_groups(identity_edges(i.users, i.user_ids)))
    return wh.table("identity_components")

