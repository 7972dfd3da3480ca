"""Erased persons leave no trace, and everything else equals a refresh without them."""

import glob
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from winback.config import DEFAULT
from winback.plans import erasure, tables
from winback.plans.store import Warehouse, working_files
from winback.sources import INPUT_TABLES, Inputs


def persons(links, asked):
    """Ids linked to those asked for, found step by step."""
    known = {("user", u.strip(" ")) for u in asked}
    while True:
        more = set()
        for user, player in links:
            pair = {("user", user and user.strip(" ")), ("player", player and player.strip(" "))}
            if None not in (user, player) and pair & known:
                more |= pair
        if more <= known:
            return known
        known |= more


@pytest.mark.parametrize("asked", [["1"], [" 4 "], ["9"], [None], []])
def test_all_ids_of_a_person(spark, asked):
    # Made-up ids: 1 - P1 - 2 - P2 - "3 " and, by its other spelling, 3 - P3; 4 stands alone with P4.
    users = [("1", "P1"), ("2", "P1"), ("2", " P2"), (None, "P4"), ("5", None)]
    mapped = [("3 ", "P2"), ("3", "P3"), ("4", "P4"), ("4", "P4")]

    schema = "user_id string, player_id string"
    inputs = SimpleNamespace(users=spark.createDataFrame(users, schema), user_ids=spark.createDataFrame(mapped, schema))
    found = erasure.ids_of_persons(inputs, spark.createDataFrame([(a,) for a in asked], "user_id string"))
    assert {tuple(r) for r in found.collect()} == persons(users + mapped, [a for a in asked if a])


def test_tables_equal_a_refresh_without_the_persons(spark, small):
    inputs, wh = Inputs(spark, small), Warehouse.fresh(spark, "erasure_test")
    with working_files(spark):
        tables.refresh(inputs, wh, DEFAULT)
    ledger_before = spark_rows(wh.table("acquisition_ledger").drop("user_id_bucket"))
    asked = inputs.users.where(F.col("user_id").endswith("7")).select("user_id")
    gone = {r.id for r in erasure.ids_of_persons(inputs, asked).collect()}
    mart = spark_rows(erasure.erase(inputs, wh, asked, f"{wh.root}/inputs"))

    left = Inputs(spark, f"{wh.root}/inputs")
    again = Warehouse.fresh(spark, "erasure_rebuilt")
    assert mart == spark_rows(tables.refresh(left, again, DEFAULT))
    for name in erasure.LIFECYCLE_TABLES:
        rows = spark_rows(wh.table(name).drop("user_id_bucket"))
        assert rows == spark_rows(again.table(name).drop("user_id_bucket").select(*wh.table(name).drop("user_id_bucket").columns)), name
        if name == "acquisition_ledger":
            user = wh.table(name).columns.index("user_id")
            assert rows == {r: n for r, n in ledger_before.items() if (r[user] or "").strip(" ") not in gone}

    # Nothing below the warehouse names an erased person, older copies included.
    files = [f for f in glob.glob(f"{re.sub('^file:', '', wh.root)}/**/*.parquet", recursive=True) if "part-" in f]
    for folder in {f.rsplit("/part-", 1)[0] for f in files}:
        rows = spark.read.parquet(folder)
        for column in {"user_id", "customer_user_id", "event_user", "player_id"} & set(rows.columns):
            assert not gone & {(r[0] or "").strip(" ") for r in rows.select(column).distinct().collect()}, (folder, column)

    assert spark_rows(erasure.erase(left, wh, asked, f"{wh.root}/inputs-again")) == mart
    for name in INPUT_TABLES:
        assert left.table(name).count() == Inputs(spark, f"{wh.root}/inputs-again").table(name).count()
