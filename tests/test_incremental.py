"""Incremental loads give what a full rebuild gives."""

from pyspark.sql import functions as F

from winback.config import DEFAULT
from winback.plans import mart_refresh
from winback.plans.stages import Stages
from winback.plans.store import Warehouse
from winback.sources import Inputs


def test_batches_of_one_received_day_add_up(spark, small):
    inputs = Inputs(spark, small)
    purchases = Stages(inputs, DEFAULT).purchases
    early, late = (purchases.where(F.col("purchase_id") % 2 == k) for k in (0, 1))
    warehouse = Warehouse.fresh(spark, "batches")
    mart_refresh.build(Stages(inputs, DEFAULT, purchases=early), warehouse)
    stages = Stages(inputs, DEFAULT)
    rebuilt = sorted(map(str, mart_refresh.build(stages, Warehouse.fresh(spark, "rebuilt")).collect()))
    for _ in range(2):
        assert sorted(map(str, mart_refresh.refresh(stages, warehouse, late).collect())) == rebuilt


def test_picked_purchases_are_not_read_again(spark):
    rows = [("gs_gp", "P1", 1), ("gs_gp", "P1", 1), ("gs_gp", "P2", 2), ("gs_as", "P1", 3), ("gs_gp", None, 4)]
    purchases = spark.createDataFrame(rows, "app_short string, player_id string, n int").selectExpr(
        "*", "timestamp_ntz'2023-01-01 10:00:00' AS created", "CAST(n AS decimal(10,2)) AS revenue_usd"
    )
    players = spark.createDataFrame([("gs_gp", "P1")], "app_short string, player_id string")
    picked = mart_refresh.purchases_of(players, purchases)
    assert [(r.app_short, r.player_id, int(r.revenue_usd)) for r in picked.collect()] == [("gs_gp", "P1", 1)] * 2
    # Every sum over them starts from the stored rows, not from the join.
    assert "Join" not in picked.groupBy("player_id").count()._jdf.queryExecution().optimizedPlan().toString()
