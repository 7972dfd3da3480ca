"""Incremental refresh of the cohort mart when late purchases arrive.

The build stores, beside the mart: the purchases it used (partitioned by
the day they were received), the qualified returns, the acquisition ledger
(clustered by user) and the links from each (app, player) to the ledger
users it pays into.  A refresh then

1. stores the batch's purchases under the batch's own id (so a rerun of the
   same batch changes nothing, while purchases delivered twice count twice,
   as in a full build),
2. finds the users linked to the batch's (app, player) pairs,
3. recomputes only those users' install and return revenue from all stored
   purchases and rewrites the ledger buckets that hold them,
4. recomputes only the cohorts those users belong to (cohort keys do not
   depend on revenue) and swaps in the new mart in one step.

Distinct payer counts do not add up across users, so an affected cohort is
recomputed whole from the ledger rather than adjusted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.functions import collapse_long_tail
from winback.operators import cohorts, revenue
from winback.plans.stages import Stages
from winback.plans.store import Warehouse, insert_overwriting_partitions, materialize
from winback.schemas import COHORT_MART

USER_SORT = ("app_short", "user_id")
USER = ["app_short", "user_id"]


BATCH = ["batch_id", "received_date"]


def _of_batch(df: DataFrame, batch_id: str) -> DataFrame:
    return df.withColumns({"batch_id": F.lit(batch_id), "received_date": F.col("received_at").cast("date")})


def batch_fingerprint(batch: DataFrame) -> str:
    """An id that depends on a batch's rows alone, whatever their order."""
    row = F.xxhash64(*batch.columns)
    halves = batch.agg(F.count(F.lit(1)), F.sum(F.pmod(row, F.lit(1 << 31))), F.bit_xor(row)).first()
    return "-".join(str(h or 0).replace("-", "m") for h in halves)


def links(stages: Stages, qualified: DataFrame) -> DataFrame:
    """(app, player) -> (app, user) pairs whose purchases reach the ledger."""
    c = stages.config
    installs = revenue.install_records_in_range(stages.inputs.users, stages.inputs.partners, c.apps, c.start, c.end)
    return (
        installs.select("app_short", "player_id", "user_id")
        .unionByName(qualified.select("app_short", "player_id", "user_id"))
        .where(F.col("player_id").isNotNull())
        .distinct()
    )


def purchases_of(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """The purchases of ``players``, picked out once for the several sums that read them."""
    needed = purchases.select("app_short", "player_id", "created", "revenue_usd")
    return materialize(needed.join(players, ["app_short", "player_id"], "left_semi"))


def ledger_of(stages: Stages, qualified: DataFrame, installs_users: DataFrame | None, purchases: DataFrame) -> DataFrame:
    c = stages.config
    users = stages.inputs.users
    if installs_users is not None:
        users = users.join(installs_users, USER, "left_semi")
        qualified = qualified.join(installs_users, USER, "left_semi")
    # Installs and returns both earn from the same daily sums.
    daily = materialize(revenue.purchase_days(purchases))
    installs = revenue.install_revenue(users, stages.inputs.partners, purchases, c.apps, c.start, c.end, c.horizons, daily)
    returns = materialize(revenue.return_revenue(qualified, purchases, c.horizons, daily))
    overlap = revenue.install_overlap(installs, returns, c.minus_horizons)
    return revenue.acquisition_ledger(overlap, returns, c.horizons, c.minus_horizons)


def mart_of(stages: Stages, ledger: DataFrame) -> DataFrame:
    c = stages.config
    return cohorts.cohort_mart(ledger, c.kept_countries, c.kept_sources, c.horizons, c.minus_horizons).to(COHORT_MART)


def build(stages: Stages, warehouse: Warehouse) -> DataFrame:
    """Full build of the mart and of the state that incremental refreshes use."""
    warehouse.replace("mart_purchases", _of_batch(stages.purchases, "first"), partition_by=BATCH)
    purchases = warehouse.table("mart_purchases").drop(*BATCH)
    warehouse.replace("qualified_returns", stages.qualified_returns)
    qualified = warehouse.table("qualified_returns")
    warehouse.replace("revenue_links", links(stages, qualified))
    warehouse.replace("acquisition_ledger", ledger_of(stages, qualified, None, purchases), cluster_by="user_id", sort_by=USER_SORT)
    warehouse.replace("cohort_mart", mart_of(stages, warehouse.table("acquisition_ledger").drop("user_id_bucket")))
    return warehouse.table("cohort_mart")


def refresh(stages: Stages, warehouse: Warehouse, batch: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Apply a batch of newly received purchases; the result equals a full rebuild over all deliveries.

    A batch that comes again under the same ``batch_id`` replaces its own rows.  By default the
    id is taken from the batch's rows.
    """
    warehouse.overwrite_partitions("mart_purchases", _of_batch(batch, batch_id or batch_fingerprint(batch)), BATCH)
    pairs = batch.where(F.col("player_id").isNotNull()).select("app_short", "player_id").distinct()
    affected = materialize(
        warehouse.table("revenue_links").join(pairs, ["app_short", "player_id"], "left_semi").select(*USER).distinct()
    )
    qualified = warehouse.table("qualified_returns")
    # Only the affected users' players count; all other purchases are left out before anything is summed.
    players = warehouse.table("revenue_links").join(affected, USER, "left_semi").select("app_short", "player_id").distinct()
    purchases = purchases_of(players, warehouse.table("mart_purchases"))
    fresh_rows = ledger_of(stages, qualified, affected, purchases)

    # Rewrite the ledger buckets that hold affected users.
    n = warehouse.bucket_count("acquisition_ledger")
    bucket = F.pmod(F.hash("user_id"), F.lit(n))
    ledger_now = warehouse.table("acquisition_ledger")
    columns = [c for c in ledger_now.columns if c != "user_id_bucket"]
    buckets = affected.select(bucket.alias("user_id_bucket")).distinct()
    kept = ledger_now.join(buckets, "user_id_bucket", "left_semi").join(affected, USER, "left_anti")
    merged = materialize(
        kept.select(*columns)
        .unionByName(fresh_rows.select(*columns))
        .repartition(n, "user_id")
        .withColumn("user_id_bucket", bucket)
        .sortWithinPartitions(*USER_SORT)
    )
    insert_overwriting_partitions(merged.select(*ledger_now.columns), warehouse.name("acquisition_ledger"))

    # Recompute only the cohorts of affected users, then swap in the whole mart at once.
    ledger = warehouse.table("acquisition_ledger").drop("user_id_bucket")
    touched_ledger = ledger.join(affected, USER, "left_semi")
    keys = materialize(mart_of(stages, touched_ledger).select(*[F.col(d).alias(f"k_{d}") for d in cohorts.DIMENSIONS]).distinct())
    c = stages.config
    keyed = ledger.select(
        *columns,
        F.trunc("install_date", "month").alias("_install_month"),
        collapse_long_tail("country_code", c.kept_countries).alias("_country_code"),
        collapse_long_tail("media_source", c.kept_sources).alias("_media_source"),
    )
    ledger_keys = {
        "install_month": "_install_month",
        "country_code": "_country_code",
        "media_source": "_media_source",
    }
    in_cohort = reduce(
        lambda a, b: a & b,
        [F.col(ledger_keys.get(d, d)).eqNullSafe(F.col(f"k_{d}")) for d in cohorts.DIMENSIONS],
    )
    cohort_rows = keyed.join(keys, in_cohort, "left_semi").select(*columns)
    recomputed = mart_of(stages, cohort_rows)
    old = warehouse.table("cohort_mart")
    same_cohort = reduce(lambda a, b: a & b, [F.col(d).eqNullSafe(F.col(f"k_{d}")) for d in cohorts.DIMENSIONS])
    unchanged = old.join(keys, same_cohort, "left_anti")
    warehouse.replace("cohort_mart", unchanged.unionByName(recomputed))
    return warehouse.table("cohort_mart")
