"""Stored-table behaviour: idempotent slice loads, emptied slices, repair, resumable loads, safe swaps."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data_dir
from winback.config import DEFAULT
from winback.operators.coverage import missing_slices, slice_grid
from winback.operators.returns import known_returns_from_feeds
from winback.plans import backfill as bf
from winback.plans.store import Warehouse, brief_shuffles, hash_joins, materialize, setting
from winback.sources import Inputs

START, END = dt.date(2021, 1, 1), dt.date(2021, 12, 31)
COLS = ["app_short", "user_id", "install_date", "install_time", "country_code", "media_source", "last_active"]


@pytest.fixture(scope="module")
def inputs(spark, small):
    return Inputs(spark, small)


@pytest.fixture(scope="module")
def expected(inputs):
    i = inputs
    df = known_returns_from_feeds(
        i.paid_reinstalls, i.organic_reinstalls, i.retargeting_conversions, i.activity_snapshots, i.app_registry,
        DEFAULT.backfill_apps, START, END,
    )
    return spark_rows(df.select(*COLS))


def _table(wh):
    return spark_rows(wh.table(bf.TABLE).select(*COLS))


def test_rerun_replaces_slices_and_clears_emptied_ones(spark, inputs, expected):
    wh = Warehouse.fresh(spark, "test_backfill")
    bf.backfill(inputs, wh, DEFAULT.backfill_apps, START, END, months_per_commit=6)
    assert _table(wh) == expected
    # A made-up row in a requested slice that yields nothing must be gone after a rerun.
    empty = missing_slices(wh.table(bf.TABLE), slice_grid(spark, DEFAULT.backfill_apps, START, END)).first()
    stray = spark.createDataFrame(
        [("ghost", dt.datetime(2021, 1, 1), None, None, None, empty.app_short, empty.install_date)],
        "user_id string, install_time timestamp_ntz, country_code string, media_source string, last_active timestamp_ntz, "
        "app_short string, install_date date",
    )
    wh.overwrite_partitions(bf.TABLE, stray, bf.SLICE)
    assert wh.table(bf.TABLE).where("user_id = 'ghost'").count() == 1
    bf.backfill(inputs, wh, DEFAULT.backfill_apps, START, END, months_per_commit=12)
    assert _table(wh) == expected


def test_repair_reloads_only_missing_cells(spark):
    inputs = Inputs(spark, data_dir("sf0.01"))
    i = inputs
    expected = spark_rows(
        known_returns_from_feeds(
            i.paid_reinstalls, i.organic_reinstalls, i.retargeting_conversions, i.activity_snapshots, i.app_registry,
            DEFAULT.backfill_apps, START, END,
        ).select(*COLS)
    )
    wh = Warehouse.fresh(spark, "test_repair")
    bf.backfill(inputs, wh, DEFAULT.backfill_apps, START, END)
    parts = wh.partitions(bf.TABLE, bf.SLICE, bf.SLICE_TYPES)
    # Only days that other apps still cover stay in the observed grid after the drop.
    shared_days = parts.groupBy("install_date").count().where("count >= 2").select("install_date")
    present = (
        parts.join(shared_days, "install_date")
        .groupBy("install_date")
        .agg(F.min("app_short").alias("app_short"))
        .orderBy("install_date")
        .limit(3)
        .collect()
    )
    assert len(present) == 3
    wh.drop_partitions(bf.TABLE, [r.asDict() for r in present])
    report = {(r.app_short, r.install_date): r.rows_loaded for r in bf.repair_gaps(inputs, wh).collect()}
    for r in present:
        assert report[(r.app_short, r.install_date)] > 0
    assert _table(wh) == expected


def test_resume_skips_committed_and_replaces_partial_slices(spark, inputs, expected):
    wh = Warehouse.fresh(spark, "test_resume")
    stop = dt.date(2021, 7, 1)
    bf.backfill(inputs, wh, DEFAULT.backfill_apps, START, stop - dt.timedelta(days=1), months_per_commit=3)
    committed_before = spark.read.parquet(bf.commit_log_path(wh)).count()
    i = inputs
    partial = known_returns_from_feeds(
        i.paid_reinstalls, i.organic_reinstalls, i.retargeting_conversions, i.activity_snapshots, i.app_registry,
        DEFAULT.backfill_apps, stop, dt.date(2021, 7, 31),
    ).limit(1)
    wh.overwrite_partitions(bf.TABLE, partial.select(*bf.COLUMNS).union(partial.select(*bf.COLUMNS)), bf.SLICE)
    bf.backfill(inputs, wh, DEFAULT.backfill_apps, START, END, months_per_commit=3, resume=True)
    assert _table(wh) == expected
    log = spark.read.parquet(bf.commit_log_path(wh))
    assert log.count() == len(DEFAULT.backfill_apps) * ((END - START).days + 1)
    assert log.count() > committed_before
    assert log.groupBy(*bf.SLICE).count().where("count > 1").count() == 0


def test_failed_swap_keeps_old_table(spark):
    wh = Warehouse.fresh(spark, "test_swap")
    wh.replace("t", spark.range(5))
    broken = spark.range(5).withColumn("id", F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        wh.replace("t", broken)
    assert sorted(r.id for r in wh.table("t").collect()) == [0, 1, 2, 3, 4]


def test_brief_shuffles_restores_the_setting(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    with pytest.raises(ValueError), brief_shuffles(spark):
        assert spark.conf.get(setting) == "true"
        raise ValueError
    assert spark.conf.get(setting, None) == before


def test_hash_joins_do_not_sort_either_side(spark):
    def joined():
        left = spark.range(2000).selectExpr("id % 500 AS k", "id AS a")
        right = spark.range(500).selectExpr("id AS k", "id * 2 AS b")
        return left.join(right, "k")

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with hash_joins(spark):
            df = joined()
            rows = sorted(df.collect())
        plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
        assert rows == sorted(joined().collect()) == sorted(materialize(joined()).collect())
