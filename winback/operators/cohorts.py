"""Monthly cohort roll-up of the acquisition ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.functions import collapse_long_tail
from winback.operators.revenue import horizon_labels

DIMENSIONS = [
    "app_short",
    "install_month",
    "first_install_month",
    "country_code",
    "media_source",
    "install_type",
    "reinstall_type",
]


def cohort_mart(
    ledger: DataFrame,
    kept_countries: Sequence[str],
    kept_sources: Sequence[str],
    horizons: Sequence[int],
    minus_horizons: Sequence[int],
) -> DataFrame:
    """Installs, payers and revenue per cohort.

    Distinct users are counted in two steps instead of one aggregate with
    many ``count(DISTINCT ...)``: first one row per (cohort, user) holding a
    flag per measure (partial aggregation absorbs a hot user), then a sum of
    flags per cohort.  Revenue sums stay decimal and are cast to double last.
    """
    labels = horizon_labels(horizons)
    minus = [str(h) for h in minus_horizons] + ["all"]
    keyed = ledger.select(
        "app_short",
        F.trunc("install_date", "month").alias("install_month"),
        "first_install_month",
        collapse_long_tail("country_code", kept_countries).alias("country_code"),
        collapse_long_tail("media_source", kept_sources).alias("media_source"),
        "install_type",
        "reinstall_type",
        "user_id",
        *[f"revenue_{h}" for h in labels],
        *[f"revenue_{h}_after_r_minus" for h in minus],
    )

    def flag(cond):
        return F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0)))

    per_user = keyed.groupBy(*DIMENSIONS, "user_id").agg(
        flag(F.col("reinstall_type") != "hidden").alias("f_install"),
        *[flag(F.col(f"revenue_{h}") > 0).alias(f"f_{h}") for h in labels],
        *[flag(F.col(f"revenue_{h}_after_r_minus") > 0).alias(f"fm_{h}") for h in minus],
        *[F.sum(F.coalesce(F.col(f"revenue_{h}"), F.lit(0))).alias(f"s_{h}") for h in labels],
        *[F.sum(F.coalesce(F.col(f"revenue_{h}_after_r_minus"), F.lit(0))).alias(f"sm_{h}") for h in minus],
    )
    counted = F.col("user_id").isNotNull()

    def users_with(name):
        return F.sum(F.when(counted, F.col(name)).otherwise(F.lit(0))).cast("long")

    return per_user.groupBy(*DIMENSIONS).agg(
        users_with("f_install").alias("installs"),
        *[users_with(f"f_{h}").alias(f"payers_{h}") for h in labels],
        *[F.sum(f"s_{h}").cast("double").alias(f"revenue_{h}") for h in labels],
        *[users_with(f"fm_{h}").alias(f"payers_{h}_minus") for h in minus],
        *[F.sum(f"sm_{h}").cast("double").alias(f"revenue_{h}_after_r_minus") for h in minus],
    )


def install_cohort_mart(
    installs: DataFrame,
    kept_countries: Sequence[str],
    kept_sources: Sequence[str],
    horizons: Sequence[int],
    minus_horizons: Sequence[int],
) -> DataFrame:
    """The cohort mart over install rows only; the ``*_minus`` measures are zero."""
    labels = horizon_labels(horizons)
    minus = [str(h) for h in minus_horizons] + ["all"]
    ledger = installs.select(
        "app_short",
        "user_id",
        "install_date",
        F.trunc("install_date", "month").alias("first_install_month"),
        "country_code",
        "media_source",
        "install_type",
        "reinstall_type",
        *[f"revenue_{h}" for h in labels],
        *[F.lit(0).cast("decimal(38,2)").alias(f"revenue_{h}_after_r_minus") for h in minus],
    )
    return cohort_mart(ledger, kept_countries, kept_sources, horizons, minus_horizons)
