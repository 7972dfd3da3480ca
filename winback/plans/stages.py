"""The lifecycle stages as lazily built DataFrames over one set of inputs.

``Stages`` composes the operators with a ``LifecycleConfig``: each property
is one stage's result, built once per object and shared by later stages, so
one query plan covers raw feeds through the cohort mart.  Results that
several later steps read (known returns, the timeline, qualified returns and
return revenue) are materialised once into the shared folder, so their
upstream plans run once.  Nothing here reads rows on the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from winback.config import DEFAULT, LifecycleConfig
from winback.operators import cohorts, returns, revenue, timeline
from winback.plans.store import materialize
from winback.sources import Inputs


class Stages:
    def __init__(
        self,
        inputs: Inputs,
        config: LifecycleConfig = DEFAULT,
        known: DataFrame | None = None,
        lost: DataFrame | None = None,
        network: DataFrame | None = None,
        timeline: DataFrame | None = None,
        purchases: DataFrame | None = None,
    ):
        """Stages over ``inputs``; stored results of earlier stages may be passed in."""
        self.inputs = inputs
        self.config = config
        self._known = known
        self._lost = lost
        self._network = network
        self._timeline = timeline
        self._purchases = purchases

    @property
    def spark(self):
        return self.inputs.spark

    @property
    def purchases(self) -> DataFrame:
        return self._purchases if self._purchases is not None else self.inputs.purchases

    # Returns -----------------------------------------------------------------

    def return_stream(self, date_basis: str = "event", with_feed: bool = False) -> DataFrame:
        c, i = self.config, self.inputs
        return returns.unify_return_feeds(
            i.paid_reinstalls, i.organic_reinstalls, i.retargeting_conversions, c.apps, c.start, c.end, date_basis, with_feed
        )

    @cached_property
    def known_returns(self) -> DataFrame:
        if self._known is not None:
            return self._known
        c, i = self.config, self.inputs
        return materialize(returns.known_returns_from_feeds(
            i.paid_reinstalls,
            i.organic_reinstalls,
            i.retargeting_conversions,
            i.activity_snapshots,
            i.app_registry,
            c.backfill_apps,
            c.backfill_start,
            c.backfill_end,
        ))

    @cached_property
    def lost_returns(self) -> DataFrame:
        if self._lost is not None:
            return self._lost
        i = self.inputs
        first = returns.first_per_day(self.return_stream("event"), per_app=False)
        return returns.lost_returns(first, i.user_ids, self.known_returns, i.users, self.config.assumed_gap_days)

    @cached_property
    def tagged_returns(self) -> DataFrame:
        i = self.inputs
        network = self._network if self._network is not None else i.reengagements_network
        return timeline.tag_returns(
            self.known_returns, i.hidden_returns, self.lost_returns, i.reengagements_attributed, network
        )

    @cached_property
    def return_timeline(self) -> DataFrame:
        if self._timeline is not None:
            return self._timeline
        return materialize(timeline.timeline_from_tagged(self.tagged_returns, self.config.as_of))

    # Revenue -----------------------------------------------------------------

    @cached_property
    def first_installs(self) -> DataFrame:
        return revenue.first_installs(self.inputs.users, self.inputs.partners, self.config.apps)

    @cached_property
    def install_revenue(self) -> DataFrame:
        c, i = self.config, self.inputs
        return revenue.install_revenue(i.users, i.partners, self.purchases, c.apps, c.start, c.end, c.horizons)

    def qualified_returns_from(self, timeline_df: DataFrame) -> DataFrame:
        c = self.config
        return revenue.qualify_returns(
            timeline_df, self.inputs.user_ids, self.first_installs, c.min_gap_days, c.dormancy_edges, c.return_source_relabel
        )

    @cached_property
    def qualified_returns(self) -> DataFrame:
        return materialize(self.qualified_returns_from(self.return_timeline))

    @cached_property
    def return_revenue(self) -> DataFrame:
        return materialize(revenue.return_revenue(self.qualified_returns, self.purchases, self.config.horizons))

    @cached_property
    def install_overlap(self) -> DataFrame:
        return revenue.install_overlap(self.install_revenue, self.return_revenue, self.config.minus_horizons)

    @cached_property
    def acquisition_ledger(self) -> DataFrame:
        c = self.config
        return revenue.acquisition_ledger(self.install_overlap, self.return_revenue, c.horizons, c.minus_horizons)

    @cached_property
    def cohort_mart(self) -> DataFrame:
        c = self.config
        return cohorts.cohort_mart(self.acquisition_ledger, c.kept_countries, c.kept_sources, c.horizons, c.minus_horizons)

    @cached_property
    def install_cohort_mart(self) -> DataFrame:
        c = self.config
        return cohorts.install_cohort_mart(self.install_revenue, c.kept_countries, c.kept_sources, c.horizons, c.minus_horizons)
