"""Known-returns backfill, gap repair and resumable loading.

The table ``known_returns`` is partitioned by (app_short, install_date): one
partition per slice.  A backfill computes every requested slice in one
Spark plan per commit unit (a run of months), replaces exactly the slices
it produced, empties requested slices that now have no rows, and records
the committed slices in a commit log so that a stopped run can resume.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winback.operators.coverage import slice_grid
from winback.operators.returns import known_returns_from_feeds
from winback.operators.timeline import RETURN_COLUMNS, with_switch_date
from winback.plans.store import Warehouse
from winback.sources import Inputs

TABLE = "known_returns"
SLICE = ["app_short", "install_date"]
SLICE_TYPES = ["string", "date"]
COLUMNS = ["user_id", "install_time", "country_code", "media_source", "last_active", "app_short", "install_date"]


def commit_log_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/{TABLE}__commits"


def committed_slices(warehouse: Warehouse) -> DataFrame | None:
    jvm = warehouse.spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(commit_log_path(warehouse))
    fs = path.getFileSystem(warehouse.spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    return warehouse.spark.read.parquet(commit_log_path(warehouse)).select(*SLICE).distinct()


def _months(start: dt.date, end: dt.date, per_unit: int) -> list[tuple[dt.date, dt.date]]:
    """Consecutive runs of ``per_unit`` calendar months covering start..end."""
    units = []
    lo = start
    while lo <= end:
        y, m = lo.year, lo.month + per_unit
        y, m = y + (m - 1) // 12, (m - 1) % 12 + 1
        hi = min(dt.date(y, m, 1) - dt.timedelta(days=1), end)
        units.append((lo, hi))
        lo = hi + dt.timedelta(days=1)
    return units


class SliceLoadError(RuntimeError):
    pass


def backfill(
    inputs: Inputs,
    warehouse: Warehouse,
    apps: Sequence[str],
    start: dt.date,
    end: dt.date,
    months_per_commit: int = 12,
    resume: bool = False,
) -> DataFrame:
    """Load known returns for every app in ``apps`` and day in ``start..end``.

    Each commit unit is one Spark job: its slices are replaced (never
    appended), requested slices that yield no rows end empty, and the unit's
    slices are then appended to the commit log.  With ``resume`` the slices
    already in the commit log are skipped.  A failing unit raises
    ``SliceLoadError`` and leaves earlier units committed.  Returns the table.
    """
    spark = inputs.spark
    requested = slice_grid(spark, apps, start, end)
    done = committed_slices(warehouse) if resume else None
    pending = requested if done is None else requested.join(done, SLICE, "left_anti")
    # Commit units are whole months; only those holding a pending slice run.
    pending_months = {
        r["m"] for r in pending.select(F.trunc("install_date", "month").alias("m")).distinct().collect()
    }
    run_id = uuid.uuid4().hex
    for lo, hi in _months(start, end, months_per_commit):
        if not any(lo.replace(day=1) <= m <= hi for m in pending_months):
            continue
        unit = pending.where(F.col("install_date").between(F.lit(lo), F.lit(hi)))
        try:
            _load_unit(inputs, warehouse, apps, lo, hi, unit, run_id)
        except Exception as exc:
            raise SliceLoadError(f"known-returns slices {lo}..{hi} failed to load") from exc
    return warehouse.table(TABLE)


def _load_unit(
    inputs: Inputs, warehouse: Warehouse, apps: Sequence[str], lo: dt.date, hi: dt.date, unit: DataFrame, run_id: str
) -> None:
    unit = unit.checkpoint(eager=True)
    # The unit's slice list is bounded by apps x days of one unit.
    wanted = unit
    rows = known_returns_from_feeds(
        inputs.paid_reinstalls,
        inputs.organic_reinstalls,
        inputs.retargeting_conversions,
        inputs.activity_snapshots,
        inputs.app_registry,
        apps,
        lo,
        hi,
        wanted,
    )
    rows = rows.checkpoint(eager=True)
    warehouse.overwrite_partitions(TABLE, rows.select(*COLUMNS), SLICE)
    produced = rows.select(*SLICE).distinct()
    stale = (
        warehouse.partitions(TABLE, SLICE, SLICE_TYPES)
        .join(wanted, SLICE, "left_semi")
        .join(produced, SLICE, "left_anti")
    )
    # Slices that were stored before but now yield nothing: bounded by the unit's slices.
    warehouse.empty_partitions(TABLE, [r.asDict() for r in stale.collect()])
    counts = rows.groupBy(*SLICE).agg(F.count(F.lit(1)).alias("rows"))
    (
        unit.join(counts, SLICE, "left")
        .select(*SLICE, F.coalesce("rows", F.lit(0)).alias("rows"), F.lit(run_id).alias("run_id"))
        .write.mode("append")
        .parquet(commit_log_path(warehouse))
    )


def repair_gaps(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Reload the empty cells of the table's observed grid; returns (app, day, rows_loaded).

    The observed grid is every app present crossed with every day present,
    so a day absent for every app is not seen.  The missing-cell list is
    materialised before anything is written; only those slices are written.
    """
    present = warehouse.partitions(TABLE, SLICE, SLICE_TYPES)
    days = present.select("install_date").distinct()
    # Each app present expands to the calendar between the first and last day present, kept
    # where some app has that day: apps x days of the table's own partitions.
    everywhere = Window.partitionBy()
    span = present.groupBy("app_short").agg(F.min("install_date").alias("lo"), F.max("install_date").alias("hi"))
    grid = (
        span.select("app_short", F.min("lo").over(everywhere).alias("lo"), F.max("hi").over(everywhere).alias("hi"))
        .select("app_short", F.explode(F.sequence("lo", "hi")).alias("install_date"))
        .join(days, "install_date", "left_semi")
    )
    missing = grid.join(present, SLICE, "left_anti").checkpoint(eager=True)
    app_list = [r["app_short"] for r in missing.select("app_short").distinct().collect()]
    bounds = missing.agg(F.min("install_date").alias("lo"), F.max("install_date").alias("hi")).first()
    if not app_list:
        return missing.withColumn("rows_loaded", F.lit(0).cast("long"))
    rows = known_returns_from_feeds(
        inputs.paid_reinstalls,
        inputs.organic_reinstalls,
        inputs.retargeting_conversions,
        inputs.activity_snapshots,
        inputs.app_registry,
        app_list,
        bounds["lo"],
        bounds["hi"],
        missing,
    ).checkpoint(eager=True)
    # The cells were empty, so writing them adds rows without touching any other slice.
    warehouse.overwrite_partitions(TABLE, rows.select(*COLUMNS), SLICE)
    counts = rows.groupBy(*SLICE).agg(F.count(F.lit(1)).alias("rows_loaded"))
    return missing.join(counts, SLICE, "left").select(
        *SLICE, F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded")
    )


def load_rewritten(inputs: Inputs, warehouse: Warehouse, apps: Sequence[str], start: dt.date, end: dt.date, as_of: dt.date) -> DataFrame:
    """Load the missing slices of a known-returns table that already has switch dates.

    A slice is missing when the table holds no row of it.  New rows get their switch date, and the
    row before each new one now ends there.  The old table serves readers until the new one, still
    clustered by user and sorted by (app, user), is complete.  Without new rows nothing is written.
    """
    current = warehouse.table(TABLE).select(*RETURN_COLUMNS)
    missing = slice_grid(inputs.spark, apps, start, end).join(current.select(*SLICE).distinct(), SLICE, "left_anti").checkpoint(eager=True)
    i = inputs
    loaded = known_returns_from_feeds(
        i.paid_reinstalls, i.organic_reinstalls, i.retargeting_conversions, i.activity_snapshots, i.app_registry, apps, start, end, missing
    ).select(*RETURN_COLUMNS).checkpoint(eager=True)
    if not loaded.isEmpty():
        rows = with_switch_date(current.unionByName(loaded), as_of)
        warehouse.replace(TABLE, rows, cluster_by="user_id", sort_by=("app_short", "user_id"))
    return warehouse.table(TABLE).select(*RETURN_COLUMNS, "switch_date")
