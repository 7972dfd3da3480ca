"""Input table access.

Each input table is a Parquet dataset ``<root>/<name>.parquet`` (a file or a
partitioned folder).  ``Inputs`` reads them lazily, so a job that needs three
tables scans only those three, and only the columns it selects.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INPUT_TABLES = (
    "paid_reinstalls",
    "organic_reinstalls",
    "retargeting_conversions",
    "activity_snapshots",
    "app_registry",
    "users",
    "user_ids",
    "partners",
    "purchases",
    "hidden_returns",
    "reengagements_attributed",
    "reengagements_network",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class Inputs:
    """Lazily opened input tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def paid_reinstalls(self) -> DataFrame:
        return self.table("paid_reinstalls")

    @cached_property
    def organic_reinstalls(self) -> DataFrame:
        return self.table("organic_reinstalls")

    @cached_property
    def retargeting_conversions(self) -> DataFrame:
        return self.table("retargeting_conversions")

    @cached_property
    def activity_snapshots(self) -> DataFrame:
        return self.table("activity_snapshots")

    @cached_property
    def app_registry(self) -> DataFrame:
        return self.table("app_registry")

    @cached_property
    def users(self) -> DataFrame:
        return self.table("users")

    @cached_property
    def user_ids(self) -> DataFrame:
        return self.table("user_ids")

    @cached_property
    def partners(self) -> DataFrame:
        return self.table("partners")

    @cached_property
    def purchases(self) -> DataFrame:
        return self.table("purchases")

    @cached_property
    def hidden_returns(self) -> DataFrame:
        return self.table("hidden_returns")

    @cached_property
    def reengagements_attributed(self) -> DataFrame:
        return self.table("reengagements_attributed")

    @cached_property
    def reengagements_network(self) -> DataFrame:
        return self.table("reengagements_network")


# The column that tells when a row was delivered, as a day or a time.
ARRIVAL = {
    "paid_reinstalls": "month",
    "organic_reinstalls": "month",
    "retargeting_conversions": "month",
    "purchases": "received_at",
    "users": "install_datetime",
    "hidden_returns": "install_time",
    "reengagements_attributed": "install_time",
    "reengagements_network": "install_time",
}


class DeliveredInputs(Inputs):
    """The inputs as they were before ``day``; mappings and registries have no history and stay whole."""

    def __init__(self, spark: SparkSession, root: str, day: date):
        super().__init__(spark, root)
        self.day = day

    def table(self, name: str) -> DataFrame:
        rows = super().table(name)
        if name == "activity_snapshots":
            return rows.where(F.col("hour") < (self.day - date(1970, 1, 1)).days * 86400)
        return rows.where(F.col(ARRIVAL[name]) < F.lit(self.day)) if name in ARRIVAL else rows
