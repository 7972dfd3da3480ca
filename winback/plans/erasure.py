"""Erases persons from the inputs and from every stored lifecycle table.

All ids of one person go together: those that install records and id mappings link, however long the
chain, and those that differ only in surrounding spaces.  No lifecycle rule looks at two persons at once, so
what is left of a table is what a full refresh over the remaining inputs would give.  Only the cohort
mart adds persons up; it is rolled up again from the stored ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.config import DEFAULT, LifecycleConfig
from winback.operators.identity import identity_edges, identity_groups
from winback.plans import backfill as bf
from winback.plans import mart_refresh, tables
from winback.plans.stages import Stages
from winback.plans.store import Warehouse, materialize, working_files
from winback.schemas import COHORT_MART
from winback.sources import INPUT_TABLES, Inputs
from winback.sources.tables import table_path

# Where each input names its players, as users and as payers; the other inputs name nobody.
USER_COLUMNS = dict.fromkeys(("paid_reinstalls", "organic_reinstalls", "retargeting_conversions"), "customer_user_id") | {"activity_snapshots": "event_user"}
USER_COLUMNS |= dict.fromkeys(("users", "user_ids", "hidden_returns", "hidden_returns_local", "reengagements_attributed", "reengagements_network"), "user_id")
PLAYER_TABLES = ("users", "user_ids", "purchases")

LIFECYCLE_TABLES = (bf.TABLE, "lost_returns", "reengagements_network", "return_timeline", "acquisition_ledger")


def ids_of_persons(inputs: Inputs, user_ids: DataFrame) -> DataFrame:
    """(kind, id) of every user and player id, without surrounding spaces, of the persons behind ``user_ids``."""

    def trimmed(df: DataFrame) -> DataFrame:
        return df.select(F.trim("user_id").alias("user_id"), F.trim("player_id").alias("player_id"))

    groups = identity_groups(identity_edges(trimmed(inputs.users), trimmed(inputs.user_ids)))
    asked = user_ids.where("user_id is not null").select(F.lit("user").alias("kind"), F.trim("user_id").alias("id")).distinct()
    nodes = materialize(groups.select("kind", F.col("node").alias("id"), "component"))
    theirs = nodes.join(asked, ["kind", "id"], "left_semi").select("component").distinct()
    return nodes.join(theirs, "component", "left_semi").select("kind", "id").unionByName(asked).distinct()


def without(rows: DataFrame, ids: DataFrame, kind: str, column: str) -> DataFrame:
    """``rows`` whose id in ``column`` is not among ``ids``; null ids and repeated rows stay."""
    erased = ids.where(F.col("kind") == kind).select(F.col("id").alias("erased_id"))
    return rows.join(erased, F.trim(rows[column]) == F.col("erased_id"), "left_anti")


def erase(inputs: Inputs, warehouse: Warehouse, user_ids: DataFrame, remaining_root: str, config: LifecycleConfig = DEFAULT) -> DataFrame:
    """Erase the persons behind ``user_ids`` (user_id) and return the cohort mart without them.

    The inputs that are left are written below ``remaining_root``, for all later runs to read.  Working
    files and older copies of the tables are deleted if this run made them; the former inputs, and copies
    that earlier runs made, are their owner's to delete.  Running it again changes nothing.
    """
    with working_files(inputs.spark):
        ids = materialize(ids_of_persons(inputs, user_ids))
        for name in (*INPUT_TABLES, "hidden_returns_local"):
            rows = inputs.table(name)
            if name in USER_COLUMNS:
                rows = without(rows, ids, "user", USER_COLUMNS[name])
            if name in PLAYER_TABLES:
                rows = without(rows, ids, "player", "player_id")
            rows.write.parquet(table_path(remaining_root, name))
        for name in LIFECYCLE_TABLES:
            stored = warehouse.table(name)
            layout = {"cluster_by": "user_id", "sort_by": tables.USER_SORT} if "user_id_bucket" in stored.columns else {}
            warehouse.replace(name, without(stored.drop("user_id_bucket"), ids, "user", "user_id"), **layout)
        ledger = warehouse.table("acquisition_ledger").drop("user_id_bucket")
        mart = mart_refresh.mart_of(Stages(inputs, config), ledger)
        warehouse.replace("cohort_mart", mart.to(COHORT_MART))
    warehouse.delete_older_copies()
    return warehouse.table("cohort_mart")
