"""Streaming jobs.

Each job reads input tables as streams and handles every micro-batch with
``foreachBatch``:

* the batch's rows are stored in a table partitioned by (key, batch id),
  written with dynamic partition overwrite, so a batch replayed after a
  restart replaces its own rows instead of adding them again;
* only the keys (days, or app-day slices) the batch touched are recomputed
  from everything stored so far, and their partitions of the result table
  are replaced.

Results therefore do not depend on arrival order, batch split or lateness,
and the streaming checkpoint (under the shared folder) lets a stopped job
resume without losing or repeating rows.  Purchase de-duplication uses the
built-in streaming ``dropDuplicates`` state instead, since an id seen once
must never be written again however late its copy arrives.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from winback.config import DEFAULT
from winback.functions.columns import SECONDS_PER_DAY
from winback.jobs.activity import DAILY_ACTIVE_USERS_SQL
from winback.jobs.lifecycle import known_returns_sql
from winback.jobs.revenue_reports import DAILY_REVENUE_SQL, daily_revenue_frame
from winback.jobs.sqlparts import parse_sql
from winback.operators.returns import first_per_day, known_returns, snapshot_last_active, unify_return_feeds
from winback.plans.ingest import FEED_TABLES, typed_feed
from winback.plans.store import Warehouse
from winback.sources import Inputs
from winback.streaming.sources import stream_table

MS_PER_DAY = 86_400_000


def _run(query_builder: Callable[[], StreamingQuery]) -> None:
    q = query_builder()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming job failed: {q.exception()}")


def _write_batch(warehouse: Warehouse, table: str, rows: DataFrame, batch_id: int, keys: list[str]) -> None:
    """Store one micro-batch under (keys, batch_id); replaying the batch replaces the same partitions."""
    warehouse.overwrite_partitions(table, rows.withColumn("batch_id", F.lit(batch_id).cast("long")), [*keys, "batch_id"])


def _replace_keys(warehouse: Warehouse, table: str, rows: DataFrame, keys: list[str]) -> None:
    warehouse.overwrite_partitions(table, rows, keys)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- purchases -----------------------------------------------------------------------------------


def purchase_dedup_stream(
    spark: SparkSession, root: str, warehouse: Warehouse, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Append every new purchase id once to ``purchases_stream``.

    Streaming ``dropDuplicates`` keeps the ids already seen in the state
    store (spread over the shuffle partitions), and the file sink commits
    each batch exactly once.
    """
    path = f"{warehouse.root}/purchases_stream"
    stream = stream_table(spark, root, "purchases", max_files).dropDuplicates(["purchase_id"])
    writer = stream.writeStream.format("parquet").option("path", path).option(
        "checkpointLocation", f"{warehouse.root}/_checkpoints/purchases_stream"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


STREAMING_PURCHASE_DEDUP_SQL = "SELECT DISTINCT * FROM purchases"


def streaming_purchase_dedup(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "purchase_stream")
    _run(lambda: purchase_dedup_stream(spark, root, wh))
    return spark.read.parquet(f"{wh.root}/purchases_stream")


def daily_revenue_stream(
    spark: SparkSession, root: str, warehouse: Warehouse, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Keep ``daily_revenue_live`` current: each batch re-derives only the purchase days it touched."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["purchase_id"]).withColumn("month", F.trunc(F.col("created").cast("date"), "month"))
        _write_batch(warehouse, "purchase_batches", rows, batch_id, ["month"])
        months = rows.where(F.col("month").isNotNull()).select("month").distinct().checkpoint(eager=True)
        stored = warehouse.table("purchase_batches").join(months, "month", "left_semi")
        # daily_revenue_frame de-duplicates ids again, so copies from different batches count once.
        days = daily_revenue_frame(stored.drop("month", "batch_id")).withColumn("month", F.trunc("day", "month"))
        _replace_keys(warehouse, "daily_revenue_live", days, ["month"])

    return _start(
        stream_table(spark, root, "purchases", max_files), handle, f"{warehouse.root}/_checkpoints/daily_revenue", available_now
    )


STREAMING_DAILY_REVENUE_SQL = DAILY_REVENUE_SQL


def streaming_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "revenue_stream")
    _run(lambda: daily_revenue_stream(spark, root, wh))
    return wh.table("daily_revenue_live").select("app_short", "day", "gross", "refunds", "net", "purchases", "payers")


# --- reinstall feeds -----------------------------------------------------------------------------


def _feed_streams(spark: SparkSession, root: str, max_files: int | None) -> DataFrame:
    out = None
    for name, table in FEED_TABLES:
        part = typed_feed(stream_table(spark, root, table, max_files), name)
        out = part if out is None else out.unionByName(part)
    return out


def return_counts_stream(
    spark: SparkSession, root: str, warehouse: Warehouse, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Valid feed rows counted per (feed, app, event day); invalid rows go to ``feed_quarantine_live``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", F.col("event_ts").cast("date")).withColumn("event_month", F.trunc("day", "month"))
        valid = rows.where("valid")
        _write_batch(warehouse, "valid_feed_batches", valid, batch_id, ["event_month"])
        _write_batch(warehouse, "feed_quarantine_live", rows.where(~F.col("valid")).drop("day", "event_month"), batch_id, [])
        months = valid.select("event_month").distinct().checkpoint(eager=True)
        stored = warehouse.table("valid_feed_batches").join(months, "event_month", "left_semi")
        counts = stored.groupBy("feed", "app_short", "day", "event_month").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_user_id").alias("users")
        )
        _replace_keys(warehouse, "return_counts_live", counts, ["event_month"])

    return _start(_feed_streams(spark, root, max_files), handle, f"{warehouse.root}/_checkpoints/return_counts", available_now)


def _valid_feed_sql(feed: str, table: str) -> str:
    it, et = parse_sql("install_time"), parse_sql("event_time")
    return (
        f"SELECT '{feed}' AS feed, app_short, customer_user_id, CAST({et} AS DATE) AS day FROM {table} "
        f"WHERE customer_user_id IS NOT NULL AND {et} IS NOT NULL AND (install_time IS NULL OR {it} IS NOT NULL)"
    )


STREAMING_RETURN_COUNTS_SQL = f"""
SELECT feed, app_short, day, count(*) AS rows, count(DISTINCT customer_user_id) AS users FROM (
  {" UNION ALL ".join(_valid_feed_sql(f, t) for f, t in FEED_TABLES)}) v
GROUP BY 1, 2, 3
"""


def streaming_return_counts(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "counts_stream")
    _run(lambda: return_counts_stream(spark, root, wh))
    return wh.table("return_counts_live").select("feed", "app_short", "day", "rows", "users")


STREAM_START, STREAM_END = dt.date(2020, 12, 1), dt.date(2023, 11, 30)


def known_returns_stream(
    spark: SparkSession, root: str, warehouse: Warehouse, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Known returns kept current as feed rows arrive.

    Each batch stores its candidate reinstalls by (app, day); every slice the
    batch touched is recomputed from all stored candidates (the day's first
    reinstall per user may change when an earlier one arrives late) and
    joined to that day's static snapshot, then the slice's partition of
    ``known_returns`` is replaced, so no slice row is ever stored twice.
    """
    inputs = Inputs(spark, root)
    apps = DEFAULT.backfill_apps
    snaps = snapshot_last_active(inputs.activity_snapshots, inputs.app_registry, STREAM_START, STREAM_END)

    def handle(batch: DataFrame, batch_id: int) -> None:
        paid = batch.where(F.col("feed") == "paid").drop("feed")
        organic = batch.where(F.col("feed") == "organic").drop("feed")
        retarget = batch.where(F.col("feed") == "retargeting").drop("feed")
        candidates = (
            unify_return_feeds(paid, organic, retarget, apps, STREAM_START, STREAM_END, "install")
            .withColumn("install_date", F.col("install_time").cast("date"))
            .withColumn("month", F.trunc("install_date", "month"))
        )
        _write_batch(warehouse, "return_candidates", candidates, batch_id, ["month"])
        slices = candidates.select("app_short", "install_date", "month").distinct().checkpoint(eager=True)
        stored = (
            warehouse.table("return_candidates")
            .join(slices.select("month").distinct(), "month", "left_semi")
            .join(slices.drop("month"), ["app_short", "install_date"], "left_semi")
        )
        slices = slices.drop("month")
        firsts = first_per_day(stored.drop("install_date", "month", "batch_id"), per_app=True)
        rows = known_returns(firsts, snaps.join(slices.withColumnRenamed("install_date", "day"), ["app_short", "day"], "left_semi"))
        _replace_keys(
            warehouse,
            "known_returns",
            rows.select("user_id", "install_time", "country_code", "media_source", "last_active", "app_short", "install_date"),
            ["app_short", "install_date"],
        )

    raw = None
    for name, table in FEED_TABLES:
        s = stream_table(spark, root, table, max_files)
        if "retargeting_conversion_type" not in s.columns:
            s = s.withColumn("retargeting_conversion_type", F.lit(None).cast("string"))
        s = s.withColumn("feed", F.lit(name)).select(
            "feed", "app_short", "customer_user_id", "attribution_id", "event_name", "retargeting_conversion_type",
            "install_time", "event_time", "country_code", "media_source", "campaign", "month",
        )
        raw = s if raw is None else raw.unionByName(s)
    return _start(raw, handle, f"{warehouse.root}/_checkpoints/known_returns", available_now)


STREAMING_KNOWN_RETURNS_SQL = known_returns_sql(DEFAULT.backfill_apps, str(STREAM_START), str(STREAM_END))


def streaming_known_returns(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "known_stream")
    _run(lambda: known_returns_stream(spark, root, wh))
    return wh.table("known_returns").select(
        "app_short", "user_id", "install_date", "install_time", "country_code", "media_source", "last_active"
    )


# --- activity snapshots ---------------------------------------------------------------------------


def active_users_stream(
    spark: SparkSession, root: str, warehouse: Warehouse, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Daily active users per app, re-derived for the snapshot days each batch touched."""
    registry = Inputs(spark, root).app_registry.select("project_id", "app_short")

    def handle(batch: DataFrame, batch_id: int) -> None:
        stamp_ms = F.col("hour") * 1000
        rows = (
            batch.where(F.col("hour") % SECONDS_PER_DAY == 0)
            .join(registry, "project_id")
            .select(
                "app_short",
                F.date_from_unix_date((F.col("hour") / SECONDS_PER_DAY).cast("int")).alias("day"),
                "event_user",
                F.coalesce(F.col("last_active").between(stamp_ms - MS_PER_DAY, stamp_ms), F.lit(False)).alias("recent"),
            )
            .groupBy("app_short", "day", "event_user")
            .agg(F.max("recent").alias("recent"))
        )
        rows = rows.withColumn("month", F.trunc("day", "month"))
        _write_batch(warehouse, "active_user_batches", rows, batch_id, ["month"])
        months = rows.select("month").distinct().checkpoint(eager=True)
        stored = warehouse.table("active_user_batches").join(months, "month", "left_semi")
        counts = stored.groupBy("app_short", "day", "month").agg(
            F.count_distinct("event_user").alias("active_users"),
            F.count_distinct(F.when(F.col("recent"), F.col("event_user"))).alias("recent_users"),
        )
        _replace_keys(warehouse, "daily_active_users_live", counts, ["month"])

    return _start(
        stream_table(spark, root, "activity_snapshots", max_files), handle, f"{warehouse.root}/_checkpoints/active_users", available_now
    )


STREAMING_ACTIVE_USERS_SQL = DAILY_ACTIVE_USERS_SQL


def streaming_active_users(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "active_stream")
    _run(lambda: active_users_stream(spark, root, wh))
    return wh.table("daily_active_users_live").select("app_short", "day", "active_users", "recent_users")
