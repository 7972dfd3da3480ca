"""Revenue attribution to installs and to qualified returns.

Purchases are the large, skewed side (one test player can hold a tenth of all
rows), so they are first reduced to one row per (app, player, day) with
map-side partial aggregation.  Day-level horizons are then exact over these
daily sums.  Return intervals also have time-of-day edges (the return's own
time and its switch date); only purchases on those two edge days are joined
row by row, keyed on (app, player, day) so a hot player is split by day.
Money stays decimal until the caller casts the final sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winback.functions import asc_last, day_diff, dormancy_bucket, relabel


def horizon_labels(horizons: Sequence[int]) -> list[str]:
    return [str(h) for h in horizons] + ["all"]


def purchase_days(purchases: DataFrame) -> DataFrame:
    """Sum of ``revenue_usd`` per (app, player, purchase day); NULL day when ``created`` is NULL.

    Every purchase row counts, repeats included; a day whose amounts are all
    NULL sums to NULL.
    """
    return (
        purchases.where(F.col("player_id").isNotNull())
        .groupBy("app_short", "player_id", F.col("created").cast("date").alias("day"))
        .agg(F.sum("revenue_usd").alias("revenue"))
    )


def partner_installs(users: DataFrame, partners: DataFrame, apps: Sequence[str]) -> DataFrame:
    """Install records of ``apps`` whose partner is known, with the partner's media source."""
    dim = partners.select("partner_id", "media_source")
    return users.where(F.col("app_short").isin(list(apps))).join(dim, "partner_id")


def first_installs(users: DataFrame, partners: DataFrame, apps: Sequence[str]) -> DataFrame:
    """All-time earliest install per (app, user) among records with a known partner."""
    w = Window.partitionBy("app_short", "user_id").orderBy(*asc_last("install_datetime", "player_id", "media_source"))
    return (
        partner_installs(users, partners, apps)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("app_short", "user_id", "player_id", "install_datetime", "media_source")
    )


INSTALL_KEYS = ["app_short", "user_id", "install_datetime", "country_code", "media_source"]


def install_records_in_range(
    users: DataFrame, partners: DataFrame, apps: Sequence[str], start: date, end: date
) -> DataFrame:
    return (
        partner_installs(users, partners, apps)
        .where(F.col("install_datetime").cast("date").between(F.lit(start), F.lit(end)))
        .select("app_short", "user_id", "player_id", "install_datetime", F.col("country").alias("country_code"), "media_source")
    )


def install_revenue(
    users: DataFrame,
    partners: DataFrame,
    purchases: DataFrame,
    apps: Sequence[str],
    start: date,
    end: date,
    horizons: Sequence[int],
    daily: DataFrame | None = None,
) -> DataFrame:
    """Earliest in-range install per (app, user) with revenue at each day horizon.

    ``revenue_N`` sums purchases whose day offset from the install day is
    under N, with no lower bound; ``revenue_all`` sums every purchase.  Records
    equal in (app, user, time, country, source) pool their purchases, and a
    repeated record counts its purchases once per copy.  Sums stay decimal.
    ``daily`` may hold the ``purchase_days`` of ``purchases`` if they are already there.
    """
    records = install_records_in_range(users, partners, apps, start, end)
    copies = records.groupBy(*INSTALL_KEYS, "player_id").agg(F.count(F.lit(1)).alias("_k"))
    daily = purchase_days(purchases) if daily is None else daily
    joined = copies.join(daily, ["app_short", "player_id"], "left")
    offset = F.datediff(F.col("day"), F.col("install_datetime").cast("date"))
    amount = F.col("revenue") * F.col("_k")
    sums = [F.sum(F.when(offset < h, amount)).alias(f"revenue_{h}") for h in horizons]
    sums.append(F.sum(amount).alias("revenue_all"))
    w = Window.partitionBy("app_short", "user_id").orderBy(*asc_last("install_datetime", "country_code", "media_source"))
    return (
        joined.groupBy(*INSTALL_KEYS)
        .agg(*sums)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(
            "app_short",
            "user_id",
            F.col("install_datetime").cast("date").alias("install_date"),
            "install_datetime",
            "country_code",
            "media_source",
            F.lit("install").alias("install_type"),
            F.lit("install").alias("reinstall_type"),
            *[f"revenue_{h}" for h in horizon_labels(horizons)],
        )
    )


def qualify_returns(
    timeline: DataFrame,
    user_ids: DataFrame,
    firsts: DataFrame,
    min_gap_days: int,
    dormancy_edges: Sequence[int],
    source_relabel: Sequence[tuple[str, str]],
) -> DataFrame:
    """Timeline returns that earn revenue, one row per id-mapping row.

    Known and hidden returns need ``min_gap_days`` or more days away and a
    first install at or before the return; lost returns need no first
    install.  Re-engagements never qualify (they only end earlier intervals).
    """
    t = timeline.alias("t")
    ids = user_ids.select("user_id", "app_short", F.col("player_id").alias("map_player_id")).alias("i")
    fi = firsts.select(
        "app_short",
        "user_id",
        F.col("player_id").alias("fi_player_id"),
        F.col("install_datetime").alias("fi_time"),
        F.col("media_source").alias("fi_source"),
    ).alias("f")
    dormancy = day_diff(F.col("install_time"), F.col("last_active"))
    kind = F.col("reinstall_type")
    keep = (kind.isin("normal", "hidden") & (dormancy >= min_gap_days) & (F.col("fi_time") <= F.col("install_time"))) | (
        (kind == "lost") & F.col("fi_time").isNull()
    )
    return (
        t.join(ids, ["user_id", "app_short"])
        .join(fi, ["app_short", "user_id"], "left")
        .where(keep)
        .select(
            "app_short",
            "user_id",
            "install_date",
            "install_time",
            "country_code",
            relabel("media_source", source_relabel).alias("media_source"),
            dormancy_bucket(dormancy, dormancy_edges).alias("install_type"),
            "reinstall_type",
            "switch_date",
            F.coalesce("fi_player_id", "map_player_id").alias("player_id"),
            F.col("fi_time").cast("date").alias("first_install_date"),
            F.col("fi_source").alias("first_install_source"),
        )
    )


RETURN_KEYS = [
    "app_short",
    "user_id",
    "install_date",
    "first_install_date",
    "country_code",
    "media_source",
    "first_install_source",
    "install_type",
    "reinstall_type",
    "switch_date",
]


def return_revenue(
    qualified: DataFrame, purchases: DataFrame, horizons: Sequence[int], daily: DataFrame | None = None
) -> DataFrame:
    """Revenue credited to each qualified return.

    ``revenue_N_after_r`` counts purchases 0..N days after the return's day
    (earlier purchases that day included) made before ``switch_date``;
    ``revenue_all_after_r`` counts purchases from the return's time through
    ``switch_date`` inclusive.  A return's mapping rows pool, so k identical
    mappings count each purchase k times.  ``num`` numbers each user's
    returns in an app by day.  ``daily`` may hold the ``purchase_days`` of ``purchases``.
    """
    labels = horizon_labels(horizons)
    copies = qualified.groupBy(*RETURN_KEYS, "install_time", "player_id").agg(F.count(F.lit(1)).alias("_k"))
    start_day = F.col("install_time").cast("date")
    end_day = F.col("switch_date").cast("date")
    timed = copies.where(F.col("install_time").isNotNull() & F.col("player_id").isNotNull()).withColumn(
        "_d0", start_day
    ).withColumn("_d1", end_day)

    # Whole days strictly inside the interval: every purchase counts in the total,
    # and in horizon N when the day offset is at most N.
    daily = (purchase_days(purchases) if daily is None else daily).where(F.col("day").isNotNull())
    inner = timed.join(
        daily,
        ["app_short", "player_id"],
    ).where((F.col("day") > F.col("_d0")) & (F.col("day") < F.col("_d1")))
    inner_offset = F.datediff(F.col("day"), F.col("_d0"))
    inner_amount = F.col("revenue") * F.col("_k")
    inner_parts = inner.select(
        *RETURN_KEYS,
        *[F.when(inner_offset <= h, inner_amount).alias(f"revenue_{h}_after_r") for h in horizons],
        inner_amount.alias("revenue_all_after_r"),
    )

    # The return's own day and the switch day: compare each purchase's time.
    edges = timed.withColumn("day", F.explode(F.array_distinct(F.array("_d0", "_d1"))))
    raw = purchases.where(F.col("player_id").isNotNull() & F.col("created").isNotNull()).select(
        "app_short", "player_id", F.col("created").cast("date").alias("day"), "created", "revenue_usd"
    )
    edge = edges.join(raw, ["app_short", "player_id", "day"])
    edge_offset = F.datediff(F.col("day"), F.col("_d0"))
    edge_amount = F.col("revenue_usd") * F.col("_k")
    before_switch = F.col("created") < F.col("switch_date")
    edge_parts = edge.select(
        *RETURN_KEYS,
        *[
            F.when(edge_offset.between(0, h) & before_switch, edge_amount).alias(f"revenue_{h}_after_r")
            for h in horizons
        ],
        F.when(F.col("created").between(F.col("install_time"), F.col("switch_date")), edge_amount).alias(
            "revenue_all_after_r"
        ),
    )

    # Every qualified return appears, with NULL sums when nothing was credited.
    base = qualified.select(*RETURN_KEYS).distinct()
    empty_sums = [F.lit(None).cast("decimal(38,2)").alias(f"revenue_{h}_after_r") for h in labels]
    parts = (
        base.select(*RETURN_KEYS, *empty_sums)
        .unionByName(inner_parts, allowMissingColumns=False)
        .unionByName(edge_parts)
    )
    summed = parts.groupBy(*RETURN_KEYS).agg(*[F.sum(f"revenue_{h}_after_r").alias(f"revenue_{h}_after_r") for h in labels])
    w = Window.partitionBy("app_short", "user_id").orderBy(*asc_last("install_date"))
    return summed.withColumn("num", F.row_number().over(w)).select(
        *RETURN_KEYS[:-1], "switch_date", "num", *[f"revenue_{h}_after_r" for h in labels]
    )


def install_overlap(installs: DataFrame, returns: DataFrame, minus_horizons: Sequence[int]) -> DataFrame:
    """Copy the first qualifying return's revenue onto each install row as ``*_minus`` columns."""
    labels = [str(h) for h in minus_horizons] + ["all"]
    first = returns.where(F.col("num") == 1).select(
        "app_short",
        "user_id",
        F.col("install_date").alias("first_return_date"),
        *[F.col(f"revenue_{h}_after_r").alias(f"revenue_{h}_after_r_minus") for h in labels],
    )
    return installs.join(first, ["app_short", "user_id"], "left")


def acquisition_ledger(
    installs_with_minus: DataFrame, returns: DataFrame, horizons: Sequence[int], minus_horizons: Sequence[int]
) -> DataFrame:
    """Install rows and qualified-return rows in one ledger, ready for the cohort roll-up."""
    labels = horizon_labels(horizons)
    minus = [str(h) for h in minus_horizons] + ["all"]
    install_part = installs_with_minus.select(
        "app_short",
        "user_id",
        "install_date",
        F.trunc("install_date", "month").alias("first_install_month"),
        "country_code",
        "media_source",
        "install_type",
        "reinstall_type",
        *[F.col(f"revenue_{h}").cast("decimal(38,2)").alias(f"revenue_{h}") for h in labels],
        *[F.col(f"revenue_{h}_after_r_minus").cast("decimal(38,2)").alias(f"revenue_{h}_after_r_minus") for h in minus],
    )
    return_part = returns.select(
        "app_short",
        "user_id",
        "install_date",
        F.trunc("first_install_date", "month").alias("first_install_month"),
        "country_code",
        "media_source",
        "install_type",
        "reinstall_type",
        *[F.col(f"revenue_{h}_after_r").cast("decimal(38,2)").alias(f"revenue_{h}") for h in labels],
        *[F.lit(0).cast("decimal(38,2)").alias(f"revenue_{h}_after_r_minus") for h in minus],
    )
    return install_part.unionByName(return_part)
