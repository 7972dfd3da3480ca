"""Reinstall feeds, daily first returns, activity snapshots, known and lost returns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winback.functions import (
    asc_last,
    epoch_ms_to_timestamp,
    month_start,
    parse_time_text,
)
from winback.functions.columns import SECONDS_PER_DAY

STREAM_COLUMNS = ["app_short", "customer_user_id", "country_code", "media_source", "install_time", "type"]


def with_parsed_times(feed: DataFrame) -> DataFrame:
    """Add ``install_ts`` and ``event_ts``: the feed's time texts parsed strictly."""
    types = dict((f.name, f.dataType) for f in feed.schema.fields)
    return feed.withColumn("install_ts", parse_time_text("install_time", types.get("install_time"))).withColumn(
        "event_ts", parse_time_text("event_time", types.get("event_time"))
    )


def _month_bounds(start: date, end: date):
    return F.lit(start.replace(day=1)), F.lit(end.replace(day=1))


def unify_return_feeds(
    paid: DataFrame,
    organic: DataFrame,
    retargeting: DataFrame,
    apps: Sequence[str],
    start: date,
    end: date,
    date_basis: str = "event",
    with_feed: bool = False,
    with_campaign: bool = False,
    with_month: bool = False,
) -> DataFrame:
    """Stack the three reinstall feeds into one stream of reinstalls.

    Retargeting rows count only as reattributed installs and use their event
    time as install time.  ``date_basis='install'`` selects paid and organic
    rows by the install day (with the delivery month equal to that day's
    month); ``'event'`` selects every feed by event day and a month range.
    Paid and retargeting rows are typed ``paid``, organic rows ``organic``.
    """
    if date_basis not in ("install", "event"):
        raise ValueError(f"date_basis must be 'install' or 'event', not {date_basis!r}")
    m_lo, m_hi = _month_bounds(start, end)
    lo, hi = F.lit(start), F.lit(end)

    def branch(feed: DataFrame, tag: str, feed_name: str, retarget: bool) -> DataFrame:
        typed = with_parsed_times(feed)
        # Literal month bounds let Parquet prune delivery-month partitions.
        cond = F.col("app_short").isin(list(apps)) & F.col("month").between(m_lo, m_hi)
        if retarget:
            cond &= (F.col("retargeting_conversion_type") == "reattribution") & (F.col("event_name") == "install")
            install = F.col("event_ts")
        else:
            install = F.col("install_ts")
        basis = install if date_basis == "install" else F.col("event_ts")
        cond &= basis.cast("date").between(lo, hi)
        if date_basis == "install":
            cond &= F.col("month") == month_start(basis)
        cols = [
            F.col("app_short"),
            F.col("customer_user_id"),
            F.col("country_code"),
            F.col("media_source"),
            install.alias("install_time"),
            F.lit(tag).alias("type"),
        ]
        if with_feed:
            cols.append(F.lit(feed_name).alias("feed"))
        if with_campaign:
            cols.append(F.col("campaign"))
        if with_month:
            cols.append(F.col("month"))
        return typed.where(cond).select(*cols)

    return (
        branch(paid, "paid", "paid", False)
        .unionByName(branch(organic, "organic", "organic", False))
        .unionByName(branch(retargeting, "paid", "retargeting", True))
    )


def first_per_day(stream: DataFrame, per_app: bool = True) -> DataFrame:
    """Keep each user's earliest reinstall per calendar day.

    The key is (app, user) when ``per_app`` and the user alone otherwise.
    Ties go to app, country, source and type, ascending with NULLs last; rows
    without an install time form one group per key.
    """
    keys = ["app_short", "customer_user_id"] if per_app else ["customer_user_id"]
    dated = stream.withColumn("install_date", F.col("install_time").cast("date"))
    w = Window.partitionBy(*keys, "install_date").orderBy(
        *asc_last("install_time", "app_short", "country_code", "media_source", "type")
    )
    return (
        dated.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("app_short", "customer_user_id", "install_date", "install_time", "country_code", "media_source", "type")
    )


def snapshot_last_active(snapshots: DataFrame, registry: DataFrame, start: date, end: date) -> DataFrame:
    """Midnight snapshot rows of each app per day, with ``last_active`` as a timestamp.

    Only rows stamped exactly at a day's midnight (UTC epoch seconds) between
    ``start`` and ``end`` are read; the literal ``hour`` bounds reach the scan.
    """
    lo = (start - date(1970, 1, 1)).days * SECONDS_PER_DAY
    hi = (end - date(1970, 1, 1)).days * SECONDS_PER_DAY
    apps = registry.select("project_id", "app_short")
    return (
        snapshots.where(F.col("hour").between(lo, hi) & (F.col("hour") % SECONDS_PER_DAY == 0))
        .join(apps, "project_id")
        .select(
            "app_short",
            F.date_from_unix_date((F.col("hour") / SECONDS_PER_DAY).cast("int")).alias("day"),
            "event_user",
            epoch_ms_to_timestamp("last_active").alias("last_active"),
        )
    )


def known_returns(first_returns: DataFrame, last_active: DataFrame) -> DataFrame:
    """Daily first returns of users present in the same app's snapshot of that day.

    An exact-day lookup: a user missing from the day's snapshot drops out.
    Duplicate result rows are removed; two snapshot values give two rows.
    """
    r = first_returns.alias("r")
    s = last_active.alias("s")
    return (
        r.join(
            s,
            (F.col("r.app_short") == F.col("s.app_short"))
            & (F.col("r.customer_user_id") == F.col("s.event_user"))
            & (F.col("r.install_date") == F.col("s.day")),
        )
        .select(
            F.col("r.app_short").alias("app_short"),
            F.col("r.customer_user_id").alias("user_id"),
            F.col("r.install_date").alias("install_date"),
            F.col("r.install_time").alias("install_time"),
            F.col("r.country_code").alias("country_code"),
            F.col("r.media_source").alias("media_source"),
            F.col("s.last_active").alias("last_active"),
        )
        .distinct()
    )


def known_returns_from_feeds(
    paid: DataFrame,
    organic: DataFrame,
    retargeting: DataFrame,
    snapshots: DataFrame,
    registry: DataFrame,
    apps: Sequence[str],
    start: date,
    end: date,
    slices: DataFrame | None = None,
) -> DataFrame:
    """Known returns for every app in ``apps`` and every day in ``start..end``, as one plan.

    With ``slices`` (app_short, install_date) only those are computed: both sides are reduced to
    them before they are joined.
    """
    stream = unify_return_feeds(paid, organic, retargeting, apps, start, end, date_basis="install")
    active = snapshot_last_active(snapshots, registry, start, end)
    if slices is not None:
        days = slices.select("app_short", F.col("install_date").alias("day")).distinct()
        stream = stream.withColumn("day", F.col("install_time").cast("date")).join(days, ["app_short", "day"], "left_semi").drop("day")
        active = active.join(days, ["app_short", "day"], "left_semi")
    return known_returns(first_per_day(stream, per_app=True), active)


def lost_returns(
    first_returns_any_app: DataFrame,
    user_ids: DataFrame,
    known: DataFrame,
    users: DataFrame,
    assumed_gap_days: int = 181,
) -> DataFrame:
    """Reinstalls of mapped users with no install record and no known return in the app.

    The id mapping is joined on the user alone (any app), one row per mapping
    row.  Users with a known return in the app, an install record in any app,
    or whose mapped player has an install record are dropped.  ``last_active``
    is set ``assumed_gap_days`` before the reinstall day.
    """
    ids = user_ids.select(F.col("user_id").alias("customer_user_id"), "player_id")
    known_pairs = known.select(F.col("user_id").alias("customer_user_id"), "app_short").distinct()
    installed_users = users.select(F.col("user_id").alias("customer_user_id")).distinct()
    installed_players = users.where(F.col("player_id").isNotNull()).select("player_id").distinct()
    return (
        first_returns_any_app.join(ids, "customer_user_id")
        .join(known_pairs, ["customer_user_id", "app_short"], "left_anti")
        .join(installed_users, "customer_user_id", "left_anti")
        .join(installed_players, "player_id", "left_anti")
        .select(
            "app_short",
            F.col("customer_user_id").alias("user_id"),
            "install_date",
            "install_time",
            "country_code",
            "media_source",
            F.date_sub("install_date", assumed_gap_days).cast("timestamp_ntz").alias("last_active"),
        )
    )
