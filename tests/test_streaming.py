"""Streaming jobs: results independent of batch split, and a restart resumes without loss or repeats."""

import tempfile

from pyspark.sql import functions as F

from tests.compare import spark_rows
from winback.jobs.revenue_reports import daily_revenue_frame
from winback.plans.store import Warehouse
from winback.sources import Inputs
from winback.streaming import jobs
from winback.streaming.sources import stream_path


def _split_copy(spark, small, names, parts=4):
    """Copy tables into a scratch folder, each as ``parts`` files ordered like arrivals."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inputs = Inputs(spark, small)
    for name in names:
        df = inputs.table(name)
        df.repartitionByRange(parts, *df.columns[:1]).write.parquet(f"{root}/{name}.parquet")
    return root


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_daily_revenue_any_split_and_restart(spark, small):
    root = _split_copy(spark, small, ["purchases"])
    wh = Warehouse.fresh(spark, "test_stream_revenue")
    _run(jobs.daily_revenue_stream(spark, root, wh, max_files=1))
    got = spark_rows(wh.table("daily_revenue_live").select("app_short", "day", "gross", "refunds", "net", "purchases", "payers"))
    assert got == spark_rows(daily_revenue_frame(Inputs(spark, small).purchases))
    # Redelivered copies arriving in a later file change nothing after a restart from the checkpoint.
    again = Inputs(spark, small).purchases.where(F.col("purchase_id") % 7 == 0)
    again.write.mode("append").parquet(f"{root}/purchases.parquet")
    _run(jobs.daily_revenue_stream(spark, root, wh, max_files=1))
    assert spark_rows(wh.table("daily_revenue_live").select("app_short", "day", "gross", "refunds", "net", "purchases", "payers")) == got


def test_purchase_dedup_writes_each_id_once(spark, small):
    root = _split_copy(spark, small, ["purchases"])
    wh = Warehouse.fresh(spark, "test_stream_dedup")
    _run(jobs.purchase_dedup_stream(spark, root, wh, max_files=1))
    Inputs(spark, small).purchases.limit(50).write.mode("append").parquet(f"{root}/purchases.parquet")
    _run(jobs.purchase_dedup_stream(spark, root, wh, max_files=1))
    out = spark.read.parquet(f"{wh.root}/purchases_stream")
    assert spark_rows(out) == spark_rows(Inputs(spark, small).purchases.dropDuplicates(["purchase_id"]))


def test_stream_path_matches_file_or_folder():
    assert stream_path("/x/", "t") == "/x/{t.parquet}"
