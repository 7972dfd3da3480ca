"""Tables of an ended session are found again and brought up to date."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data_dir
from winback.config import DEFAULT
from winback.plans import mart_refresh, tables
from winback.plans.advance import advance
from winback.plans.stages import Stages
from winback.plans.store import Warehouse, setting, shared_folder
from winback.sources import Inputs

# Run by another Python process: stores all tables as of an earlier day and ends.
FIRST_SESSION = """
import datetime as dt, sys
from pyspark.sql import SparkSession, functions as F
from winback.config import DEFAULT
from winback.plans import tables
from winback.plans.store import Warehouse
from winback.sources import Inputs

folder, data = sys.argv[1:]
day = dt.date(2023, 3, 1)
arrival = dict.fromkeys(["paid_reinstalls", "organic_reinstalls", "retargeting_conversions"], "month") | {
    "purchases": "received_at", "users": "install_datetime", "activity_snapshots": "to_date(timestamp_seconds(hour))",
    "hidden_returns": "install_time", "reengagements_attributed": "install_time", "reengagements_network": "install_time"}

class Early(Inputs):
    def table(self, name):
        rows = super().table(name)
        return rows.where(F.expr(arrival[name]) < F.lit(day)) if name in arrival else rows

spark = SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "8").config("spark.sql.session.timeZone", "UTC")
spark = spark.config("spark.ui.enabled", "false").config("spark.checkpoint.dir", folder).getOrCreate()
warehouse = Warehouse.fresh(spark, "lifecycle")
tables.refresh(Early(spark, data), warehouse, DEFAULT.with_(as_of=day))
print("stored at", warehouse.root)
"""


def _all_tables(warehouse):
    names = ["known_returns", "lost_returns", "reengagements_network", "return_timeline", "acquisition_ledger", "cohort_mart", "lifecycle_run"]
    return {n: spark_rows(warehouse.table(n).drop("user_id_bucket").select(*sorted(c for c in warehouse.table(n).columns if c != "user_id_bucket"))) for n in names}


def test_a_later_process_advances_all_tables(spark):
    data = data_dir("sf0.001")
    run = subprocess.run([sys.executable, "-c", FIRST_SESSION, shared_folder(spark), data], capture_output=True, text=True, cwd=os.path.dirname(os.path.dirname(__file__)))
    assert run.returncode == 0, run.stderr[-2000:]
    warehouse = Warehouse.open(spark, run.stdout.split("stored at ")[1].strip())
    rebuilt = Warehouse.fresh(spark, "rebuilt")
    tables.refresh(Inputs(spark, data), rebuilt, DEFAULT)
    expected = _all_tables(rebuilt)
    for _ in range(2):
        advance(Inputs(spark, data), warehouse, DEFAULT)
        found = _all_tables(warehouse)
        assert [n for n in expected if found[n] != expected[n]] == []


def test_partitioned_tables_are_found_again_without_emptied_partitions(spark):
    first = Warehouse.fresh(spark, "reopened")
    rows = spark.createDataFrame([(1, "a/b", dt.date(2023, 1, 1)), (2, None, dt.date(2023, 1, 1)), (3, "c", dt.date(2023, 1, 2))], "n int, k string, day date")
    first.overwrite_partitions("t", rows, ["k", "day"])
    first.empty_partitions("t", [{"k": "c", "day": dt.date(2023, 1, 2)}])
    first.replace("u", rows, cluster_by="n", sort_by=["n"], buckets=3)
    spark.sql(f"DROP DATABASE `{first.database}` CASCADE")
    again = Warehouse.open(spark, first.root)
    assert {tuple(r) for r in again.table("t").collect()} == {(1, "a/b", dt.date(2023, 1, 1)), (2, None, dt.date(2023, 1, 1))}
    assert again.bucket_count("u") == 3 and again.table("u").count() == 3


def test_a_dominant_partition_gets_several_files(spark):
    warehouse = Warehouse.fresh(spark, "large_partition")
    rows = spark.range(400_000, numPartitions=8).select(F.sha2(F.col("id").cast("string"), 256).alias("text"), F.when(F.col("id") % 50 == 0, F.col("id") % 7).otherwise(9).alias("part"))
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m"):
        warehouse.replace("t", rows, partition_by=["part"])
    files = {r.part: r.n for r in warehouse.table("t").select("part", F.input_file_name()).distinct().groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert files[9] > 3 and all(n == 1 for part, n in files.items() if part != 9)
    assert warehouse.table("t").count() == 400_000


@pytest.mark.parametrize("case", ["repeats stored purchases", "same received day"])
def test_purchases_count_once_for_each_delivery(spark, small, case):
    inputs = Inputs(spark, small)
    purchases = inputs.purchases
    late = purchases.where("purchase_id % 5 = 0")
    early = purchases if case == "repeats stored purchases" else purchases.where("purchase_id % 5 <> 0")
    warehouse = Warehouse.fresh(spark, "deliveries")
    mart_refresh.build(Stages(inputs, DEFAULT, purchases=early), warehouse)
    expected = spark_rows(mart_refresh.build(Stages(inputs, DEFAULT, purchases=early.unionByName(late)), Warehouse.fresh(spark, "all")))
    for _ in range(2):
        assert spark_rows(mart_refresh.refresh(Stages(inputs, DEFAULT), warehouse, late)) == expected
