"""Run configuration: apps, date ranges, horizons and the cohort keep lists."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date


# App codes covered by the cohort mart, the install tables and lost returns.
MART_APPS = ("gs_as", "gs_gp", "hs_as", "hs_gp", "fd_as", "fd_gp", "ts_as", "ts_gp")

# App codes loaded by the known-returns backfill (mm titles are loaded too).
BACKFILL_APPS = (
    "gs_as", "gs_gp", "hs_as", "hs_gp", "mm_as", "mm_gp", "fd_as", "fd_gp", "ts_as", "ts_gp",
)

# Countries kept as themselves in the cohort mart; every other value becomes "Other".
KEPT_COUNTRIES = ("US", "JP", "UK", "DE", "KR", "CA", "AU", "FR", "CN", "IT", "BR")

# Media sources kept as themselves in the cohort mart; every other value becomes "Other".
KEPT_SOURCES = (
    "organic",
    "Facebook Ads",
    "googleadwords_int",
    "vungle_int",
    "applovin_int",
    "unityads_int",
    "ironsource_int",
    "liftoff_int",
    "aura_int",
    "moloco_int",
    "digitalturbine_int",
    "mistplay_int",
)

# Source relabelling applied to return rows only.
RETURN_SOURCE_RELABEL = (("restricted", "Facebook Ads"),)

# Day horizons of install and return revenue; "all" is always added.
HORIZONS = (7, 30, 90, 180, 365)

# Horizons copied from a user's first qualifying return onto the install row.
MINUS_HORIZONS = (90, 180, 365)

# Lower edges of the dormancy buckets, in days away.
DORMANCY_EDGES = (30, 60, 90, 180)


@dataclass(frozen=True)
class LifecycleConfig:
    """Parameters of one lifecycle run.

    ``as_of`` closes the last open interval of every user's timeline (its
    midnight is the last ``switch_date``).  It is today unless given;
    ``DEFAULT`` has a fixed day, so that repeated runs give identical tables.
    """

    apps: tuple[str, ...] = MART_APPS
    backfill_apps: tuple[str, ...] = BACKFILL_APPS
    start: date = date(2021, 1, 1)
    end: date = date(2023, 10, 31)
    backfill_start: date = date(2021, 1, 1)
    backfill_end: date = date(2023, 9, 30)
    as_of: date = field(default_factory=date.today)
    horizons: tuple[int, ...] = HORIZONS
    minus_horizons: tuple[int, ...] = MINUS_HORIZONS
    dormancy_edges: tuple[int, ...] = DORMANCY_EDGES
    min_gap_days: int = 30
    assumed_gap_days: int = 181
    kept_countries: tuple[str, ...] = KEPT_COUNTRIES
    kept_sources: tuple[str, ...] = KEPT_SOURCES
    return_source_relabel: tuple[tuple[str, str], ...] = field(default=RETURN_SOURCE_RELABEL)

    def with_(self, **changes) -> "LifecycleConfig":
        return replace(self, **changes)


DEFAULT = LifecycleConfig(as_of=date(2023, 12, 1))
