"""Brings stored lifecycle tables up to date with newly delivered data.

The tables may come from a session that has ended.  Everything delivered since the last run's as-of day
is new: feed rows by delivery month, snapshots by stamp, purchases by arrival, installs and upstream
returns by their time.  Each step recomputes only what new rows can change:

* known returns: the days since then; stored days keep their rows,
* lost returns: users with new reinstalls or new install records,
* the ledger: users with new purchases or installs, or whose timeline changed other than by the as-of
  day at its open end.

Switch dates and the mart are rebuilt from the stored tables, since a later as-of day moves the end of every
user's last return.  Every table is replaced only once its new copy is complete, and the run's day
is stored last, so a run that stopped half-way can simply be started again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.config import DEFAULT, LifecycleConfig
from winback.operators import returns
from winback.operators import timeline as tl
from winback.plans import backfill as bf
from winback.plans import mart_refresh, tables
from winback.plans.stages import Stages
from winback.plans.store import Warehouse, materialize
from winback.schemas import COHORT_MART
from winback.sources import Inputs

USER = ["app_short", "user_id"]


def _known(inputs: Inputs, warehouse: Warehouse, config: LifecycleConfig, since: dt.date) -> DataFrame:
    stored = tables.stored(warehouse, bf.TABLE, tl.RETURN_COLUMNS).where(F.col("install_date") < F.lit(since))
    first = max(since, config.backfill_start)
    if first > config.backfill_end:
        return stored
    i = inputs
    new = returns.known_returns_from_feeds(
        i.paid_reinstalls, i.organic_reinstalls, i.retargeting_conversions, i.activity_snapshots, i.app_registry,
        config.backfill_apps, first, config.backfill_end,
    )
    return stored.unionByName(new.select(*tl.RETURN_COLUMNS))


def _lost(inputs: Inputs, warehouse: Warehouse, config: LifecycleConfig, since: dt.date, known: DataFrame) -> DataFrame:
    """Stored lost returns, computed anew for users whom new reinstalls or installs concern."""
    feeds = [inputs.paid_reinstalls, inputs.organic_reinstalls, inputs.retargeting_conversions]
    users = None
    for feed in feeds:
        ids = feed.where(F.col("month") >= F.lit(since)).select(F.col("customer_user_id").alias("user_id"))
        users = ids if users is None else users.unionByName(ids)
    installed = inputs.users.where(F.col("install_datetime") >= F.lit(since))
    mapped = inputs.user_ids.join(installed.select("player_id"), "player_id", "left_semi")
    users = users.unionByName(installed.select("user_id")).unionByName(mapped.select("user_id")).where("user_id is not null")
    users = materialize(users.distinct())

    stream = Stages(inputs, config).return_stream("event")
    theirs = stream.join(users.withColumnRenamed("user_id", "customer_user_id"), "customer_user_id", "left_semi")
    again = returns.lost_returns(returns.first_per_day(theirs, per_app=False), inputs.user_ids, known, inputs.users, config.assumed_gap_days)
    kept = warehouse.table("lost_returns").join(users, "user_id", "left_anti")
    return kept.select(*tl.RETURN_COLUMNS).unionByName(again.select(*tl.RETURN_COLUMNS))


def _changed_users(old: DataFrame, new: DataFrame, was: dt.date, now: dt.date) -> DataFrame:
    """Users whose timeline differs in more than the as-of day at its open end."""

    def rows(timeline: DataFrame, as_of: dt.date, side: int) -> DataFrame:
        end = F.when(F.col("switch_date") != F.lit(as_of).cast("timestamp_ntz"), F.col("switch_date"))
        return timeline.select(*tables.TIMELINE_COLUMNS).withColumns({"switch_date": end, "side": F.lit(side)})

    both = rows(old, was, -1).unionByName(rows(new, now, 1))
    return both.groupBy(*tables.TIMELINE_COLUMNS).agg(F.sum("side").alias("n")).where("n <> 0").select(*USER).distinct()


def advance(inputs: Inputs, warehouse: Warehouse, config: LifecycleConfig = DEFAULT) -> DataFrame:
    """Take in everything delivered since the last run; all tables then equal a full refresh.

    ``config`` may differ from that of the last run in ``as_of`` alone.  Returns the cohort mart.
    """
    from winback.jobs.audits import require_conforming_inputs

    require_conforming_inputs(inputs.spark, inputs.root)
    since = warehouse.table("lifecycle_run").first()["as_of"]

    known = materialize(_known(inputs, warehouse, config, since))
    lost = materialize(_lost(inputs, warehouse, config, since, known))
    warehouse.replace(bf.TABLE, tl.with_switch_date(known, config.as_of), cluster_by="user_id", sort_by=tables.USER_SORT)
    warehouse.replace("lost_returns", lost)
    earlier = tables.stored(warehouse, "reengagements_network", tl.RETURN_COLUMNS).where(F.col("install_time") < F.lit(since))
    later = inputs.reengagements_network.where(F.col("install_time") >= F.lit(since)).select(*tl.RETURN_COLUMNS)
    network = tl.with_switch_date(earlier.unionByName(later), config.as_of)
    warehouse.replace("reengagements_network", network, cluster_by="user_id", sort_by=tables.USER_SORT)

    known, network = (tables.stored(warehouse, t, tl.RETURN_COLUMNS) for t in (bf.TABLE, "reengagements_network"))
    stages = Stages(inputs, config, known=known, lost=warehouse.table("lost_returns"), network=network)
    timeline, qualified = stages.return_timeline, stages.qualified_returns
    before = tables.stored(warehouse, "return_timeline", tables.TIMELINE_COLUMNS)

    links = mart_refresh.links(stages, qualified)
    paid = inputs.purchases.where((F.col("received_at") >= F.lit(since)) & F.col("player_id").isNotNull())
    affected = (
        _changed_users(before, timeline, since, config.as_of)
        .unionByName(inputs.users.where(F.col("install_datetime") >= F.lit(since)).select(*USER))
        .unionByName(links.join(paid, ["app_short", "player_id"], "left_semi").select(*USER))
    )
    affected = materialize(affected.distinct())
    players = links.join(affected, USER, "left_semi").select("app_short", "player_id").distinct()
    purchases = mart_refresh.purchases_of(players, inputs.purchases)
    fresh = mart_refresh.ledger_of(stages, qualified, affected, purchases)
    kept = warehouse.table("acquisition_ledger").drop("user_id_bucket").join(affected, USER, "left_anti")
    # The ledger goes first: until the timeline is replaced, a new run finds the same changes again.
    warehouse.replace("acquisition_ledger", kept.unionByName(fresh), cluster_by="user_id", sort_by=tables.USER_SORT)
    warehouse.replace("return_timeline", timeline, cluster_by="user_id", sort_by=tables.USER_SORT)
    mart = mart_refresh.mart_of(stages, warehouse.table("acquisition_ledger").drop("user_id_bucket"))
    warehouse.replace("cohort_mart", mart.to(COHORT_MART))
    warehouse.replace("lifecycle_run", inputs.spark.createDataFrame([(config.as_of,)], "as_of date"))
    return warehouse.table("cohort_mart")
