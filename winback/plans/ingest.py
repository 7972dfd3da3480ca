"""Typed ingest of the reinstall feeds and the purchase tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.functions.columns import SECONDS_PER_DAY
from winback.operators.purchases import dedup_purchases
from winback.operators.returns import with_parsed_times
from winback.plans.store import Warehouse
from winback.schemas import TYPED_FEED
from winback.sources import Inputs

FEED_TABLES = (("paid", "paid_reinstalls"), ("organic", "organic_reinstalls"), ("retargeting", "retargeting_conversions"))


def typed_feed(feed: DataFrame, name: str) -> DataFrame:
    """One feed with parsed times and a validity flag; every other column is copied unchanged.

    A row is invalid when a non-NULL time text does not parse, when the user
    id is NULL, or when there is no event time.
    """
    typed = with_parsed_times(feed)
    if "retargeting_conversion_type" not in feed.columns:
        typed = typed.withColumn("retargeting_conversion_type", F.lit(None).cast("string"))
    bad_time = (F.col("install_time").isNotNull() & F.col("install_ts").isNull()) | (
        F.col("event_time").isNotNull() & F.col("event_ts").isNull()
    )
    valid = ~bad_time & F.col("customer_user_id").isNotNull() & F.col("event_ts").isNotNull()
    return typed.withColumn("feed", F.lit(name)).withColumn("valid", valid).select(*TYPED_FEED.fieldNames())


def typed_feeds(inputs: Inputs) -> DataFrame:
    out = None
    for name, table in FEED_TABLES:
        part = typed_feed(inputs.table(table), name)
        out = part if out is None else out.unionByName(part)
    return out


def ingest_feeds(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Write valid rows to ``typed_feeds`` (partitioned by feed and month) and invalid ones to ``feed_quarantine``.

    Stores and returns the valid and invalid rows of each feed, counted in the written tables (``feed_counts``).
    """
    rows = typed_feeds(inputs).checkpoint(eager=True)
    warehouse.replace("typed_feeds", rows.where("valid"), partition_by=["feed", "month"])
    warehouse.replace("feed_quarantine", rows.where(~F.col("valid")))
    written = warehouse.table("typed_feeds").unionByName(warehouse.table("feed_quarantine"))
    counts = written.groupBy("feed").agg(
        F.count(F.when(F.col("valid"), 1)).alias("valid_rows"), F.count(F.when(~F.col("valid"), 1)).alias("invalid_rows")
    )
    warehouse.replace("feed_counts", counts)
    return warehouse.table("feed_counts")


def store_deduplicated_purchases(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Write ``purchases_dedup``: one row per purchase id."""
    warehouse.replace("purchases_dedup", dedup_purchases(inputs.purchases))
    return warehouse.table("purchases_dedup")


def store_daily_revenue(revenue: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write ``daily_revenue`` partitioned by month."""
    warehouse.replace("daily_revenue", revenue.withColumn("month", F.trunc("day", "month")), partition_by=["month"])
    return warehouse.table("daily_revenue").drop("month")


def store_partitioned_inputs(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Store the event-level inputs in the partitions that later jobs read them by.

    Feeds go by delivery month, snapshots by project and day, purchases by the day they were received.
    Rows and their columns stay as they are.  Returns (table_name, project_id, day, row_count) for each
    partition, counted in the stored tables.
    """
    layouts = {name: {"month": F.col("month")} for _, name in FEED_TABLES}
    snapshot_date = F.date_from_unix_date(F.floor(F.col("hour") / SECONDS_PER_DAY).cast("int"))
    layouts["activity_snapshots"] = {"project_id": F.col("project_id"), "snapshot_date": snapshot_date}
    layouts["purchases"] = {"received_date": F.col("received_at").cast("date")}
    report = None
    for name, parts in layouts.items():
        warehouse.replace(name, inputs.table(name).withColumns(parts), partition_by=list(parts))
        project = F.col("project_id") if "project_id" in parts else F.lit(None).cast("int")
        counts = warehouse.table(name).groupBy(project.alias("project_id"), F.col(list(parts)[-1]).alias("day")).agg(F.count(F.lit(1)).alias("row_count"))
        counts = counts.select(F.lit(name).alias("table_name"), "project_id", "day", "row_count")
        report = counts if report is None else report.unionByName(counts)
    return report
