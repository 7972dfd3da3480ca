"""Jobs that maintain the stored lifecycle tables.

Each job reads its inputs (input tables or earlier stored tables), computes
one stage with the operators, and replaces its table through the
warehouse's staged swap, so a failure leaves every earlier table intact.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.config import DEFAULT, LifecycleConfig
from winback.operators import timeline as tl
from winback.plans import backfill as bf
from winback.plans import mart_refresh
from winback.plans.stages import Stages
from winback.plans.store import Warehouse, insert_overwriting_partitions
from winback.sources import Inputs

USER_SORT = ("app_short", "user_id")
TIMELINE_COLUMNS = tl.RETURN_COLUMNS + ["switch_date", "reinstall_type"]


def stored(warehouse: Warehouse, table: str, columns) -> DataFrame:
    """A stored table with only its data columns (cluster buckets dropped)."""
    return warehouse.table(table).select(*columns)


def import_table(warehouse: Warehouse, table: str, df: DataFrame) -> DataFrame:
    """Copy an upstream table into the warehouse as-is (full refresh)."""
    warehouse.replace(table, df)
    return warehouse.table(table)


def switch_rewrite(warehouse: Warehouse, table: str, as_of: dt.date, buckets: int | None = None) -> DataFrame:
    """Rewrite a return table in place, adding each row's ``switch_date``.

    The new copy goes to a uniquely named staging table clustered by user and
    sorted by (app, user); the old table is swapped out only once it is complete.
    """
    source = warehouse.table(table).select(*tl.RETURN_COLUMNS)
    warehouse.replace(table, tl.with_switch_date(source, as_of), cluster_by="user_id", sort_by=USER_SORT, buckets=buckets)
    return stored(warehouse, table, tl.RETURN_COLUMNS + ["switch_date"])


def build_lost_returns(stages: Stages, warehouse: Warehouse) -> DataFrame:
    """Full refresh of ``lost_returns``."""
    warehouse.replace("lost_returns", stages.lost_returns)
    return warehouse.table("lost_returns")


def build_timeline(stages: Stages, warehouse: Warehouse, buckets: int | None = None, store_events: bool = False) -> DataFrame:
    """Full refresh of ``return_timeline``, clustered by user.

    With ``store_events`` the tagged rows it is built from are also kept in
    the day-partitioned ``return_events`` table, which daily upserts need.
    """
    events = stages.tagged_returns
    if store_events:
        warehouse.replace("return_events", events, partition_by=["install_date"])
        events = warehouse.table("return_events")
    timeline = tl.timeline_from_tagged(events, stages.config.as_of)
    warehouse.replace("return_timeline", timeline, cluster_by="user_id", sort_by=USER_SORT, buckets=buckets)
    return stored(warehouse, "return_timeline", TIMELINE_COLUMNS)


def table_bytes(warehouse: Warehouse, table: str) -> int:
    """Bytes stored under a table's location (file-system metadata only)."""
    spark = warehouse.spark
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {warehouse.name(table)}").where("col_name = 'Location'").first()[1]
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


TARGET_FILE_BYTES = 256 * 1024 * 1024


def compact(warehouse: Warehouse, table: str, columns, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite a user-keyed table into fewer, larger files, rows unchanged.

    The file count is the table's size over ``target_file_bytes``; each file
    holds one hash bucket of users, sorted by (app, user).  The compacted copy
    replaces the table only once it is complete.
    """
    files = max(1, math.ceil(table_bytes(warehouse, table) / target_file_bytes))
    source = warehouse.table(table).select(*columns)
    warehouse.replace(table, source, cluster_by="user_id", sort_by=USER_SORT, buckets=files)
    return stored(warehouse, table, columns)


def upsert_timeline_day(warehouse: Warehouse, day_rows: DataFrame, day: dt.date, as_of: dt.date) -> DataFrame:
    """Merge one day of tagged returns into the stored timeline.

    The day's rows replace that day in ``return_events``; the timeline of
    every user with a row that day, before or now, is rebuilt from all of the
    user's events, which resets the switch date of the user's previous last row.  Only the
    hash buckets holding those users are rewritten; running the same day
    again gives the same table.
    """
    rows = day_rows.where(F.col("install_date") == F.lit(day)).select(*tl.RETURN_COLUMNS, "reinstall_type")
    # A corrected day may lack users that it had; their timelines change too.
    replaced = warehouse.table("return_events").where(F.col("install_date") == F.lit(day))
    users = rows.select("user_id", "app_short").unionByName(replaced.select("user_id", "app_short"))
    affected = users.distinct().checkpoint(eager=True)
    warehouse.overwrite_partitions("return_events", rows, ["install_date"])
    n = warehouse.bucket_count("return_timeline")
    bucket = F.pmod(F.hash("user_id"), F.lit(n))
    affected_buckets = affected.select(bucket.alias("user_id_bucket")).distinct()
    rebuilt = tl.timeline_from_tagged(
        warehouse.table("return_events").join(affected, ["user_id", "app_short"], "left_semi"), as_of
    )
    current = warehouse.table("return_timeline")
    kept = current.join(affected_buckets, "user_id_bucket", "left_semi").join(
        affected, ["user_id", "app_short"], "left_anti"
    )
    merged = (
        kept.select(*TIMELINE_COLUMNS)
        .unionByName(rebuilt.select(*TIMELINE_COLUMNS))
        .repartition(n, "user_id")
        .withColumn("user_id_bucket", bucket)
        .sortWithinPartitions(*USER_SORT)
    )
    # Materialise the new buckets first: the table cannot be overwritten while the plan reads it.
    merged = merged.checkpoint(eager=True)
    insert_overwriting_partitions(merged.select(*warehouse.table("return_timeline").columns), warehouse.name("return_timeline"))
    return stored(warehouse, "return_timeline", TIMELINE_COLUMNS)


def build_cohort_mart(stages: Stages, warehouse: Warehouse) -> DataFrame:
    """Store the acquisition ledger, then full-refresh ``cohort_mart`` with the declared 28-column schema."""
    ledger_rows = mart_refresh.ledger_of(stages, stages.qualified_returns, None, stages.purchases)
    warehouse.replace("acquisition_ledger", ledger_rows, cluster_by="user_id", sort_by=USER_SORT)
    ledger = warehouse.table("acquisition_ledger").drop("user_id_bucket")
    warehouse.replace("cohort_mart", mart_refresh.mart_of(stages, ledger))
    return warehouse.table("cohort_mart")


def refresh(inputs: Inputs, warehouse: Warehouse, config: LifecycleConfig = DEFAULT) -> DataFrame:
    """Rebuild every lifecycle table for one ``as_of``, in dependency order.

    known_returns -> lost_returns -> switch rewrites -> return_timeline ->
    cohort_mart.  Input schemas are checked before the first write; a failing
    stage raises and leaves the tables of earlier stages in place.
    """
    from winback.jobs.audits import require_conforming_inputs

    require_conforming_inputs(inputs.spark, inputs.root)
    # Known returns are written once, with their switch dates; a partition for each (app, day)
    # would be rewritten at once.
    known = Stages(inputs, config).known_returns.select(*tl.RETURN_COLUMNS)
    warehouse.replace(bf.TABLE, tl.with_switch_date(known, config.as_of), cluster_by="user_id", sort_by=USER_SORT)
    build_lost_returns(Stages(inputs, config, known=known), warehouse)
    lost = warehouse.table("lost_returns")
    import_table(warehouse, "reengagements_network", inputs.reengagements_network)
    switch_rewrite(warehouse, "reengagements_network", config.as_of)
    # The timeline takes the seven return columns; the rewrites only add switch dates.
    known = stored(warehouse, bf.TABLE, tl.RETURN_COLUMNS)
    network = stored(warehouse, "reengagements_network", tl.RETURN_COLUMNS)
    stages = Stages(inputs, config, known=known, lost=lost, network=network)
    timeline = build_timeline(stages, warehouse)
    mart = build_cohort_mart(Stages(inputs, config, known=known, lost=lost, network=network, timeline=timeline), warehouse)
    # Written last: a later run takes in what was delivered from this day on.
    warehouse.replace("lifecycle_run", inputs.spark.createDataFrame([(config.as_of,)], "as_of date"))
    return mart
