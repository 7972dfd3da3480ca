"""Switch dates and the merged return timeline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winback.functions import asc_last

RETURN_COLUMNS = ["app_short", "user_id", "install_date", "install_time", "country_code", "media_source", "last_active"]

# Order of a user's events in one app; later keys break ties on the install time.
EVENT_ORDER = ["install_time", "install_date", "country_code", "media_source", "last_active"]

RETURN_KINDS = ("normal", "hidden", "lost", "re-engagement")


def _as_of_midnight(as_of: date):
    return F.lit(as_of).cast("timestamp_ntz")


def with_switch_date(returns: DataFrame, as_of: date) -> DataFrame:
    """Add ``switch_date``, the time of the user's next event in the app, else ``as_of``.

    Exact duplicate rows are removed only after the next event is found, so
    k >= 2 identical rows followed by a later one leave two rows: one ending
    at its own time and one ending at the next event.
    """
    w = Window.partitionBy("user_id", "app_short").orderBy(*asc_last(*EVENT_ORDER))
    return (
        returns.select(*RETURN_COLUMNS)
        .withColumn("switch_date", F.coalesce(F.lead("install_time").over(w), _as_of_midnight(as_of)))
        .distinct()
    )


def tag_returns(
    known: DataFrame,
    hidden: DataFrame,
    lost: DataFrame,
    reengagements_attributed: DataFrame,
    reengagements_network: DataFrame,
) -> DataFrame:
    """Stack the five return feeds in the return layout with their ``reinstall_type``."""
    parts = [
        (known, "normal"),
        (hidden, "hidden"),
        (lost, "lost"),
        (reengagements_attributed, "re-engagement"),
        (reengagements_network, "re-engagement"),
    ]
    out = None
    for df, kind in parts:
        tagged = df.select(*RETURN_COLUMNS).withColumn("reinstall_type", F.lit(kind))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def timeline_from_tagged(tagged: DataFrame, as_of: date) -> DataFrame:
    """One row per (app, user, day): the day's first event, ending at the next event of any kind.

    Events are numbered once per (user, app); ``switch_date`` is the next
    event's time in that numbering and the day's first row is picked by the
    same numbering, so a kept row may end at a dropped row of its own day.
    Both windows share one shuffle on (user, app).
    """
    order = Window.partitionBy("user_id", "app_short").orderBy(*asc_last(*EVENT_ORDER, "reinstall_type"))
    day = Window.partitionBy("user_id", "app_short", "install_date").orderBy("_seq")
    return (
        tagged.withColumn("_seq", F.row_number().over(order))
        .withColumn("switch_date", F.coalesce(F.lead("install_time").over(order), _as_of_midnight(as_of)))
        .withColumn("_first", F.row_number().over(day))
        .where(F.col("_first") == 1)
        .select(*RETURN_COLUMNS, "switch_date", "reinstall_type")
    )


def return_timeline(
    known: DataFrame,
    hidden: DataFrame,
    lost: DataFrame,
    reengagements_attributed: DataFrame,
    reengagements_network: DataFrame,
    as_of: date,
) -> DataFrame:
    """Merge the five return feeds into one timeline per user and app."""
    return timeline_from_tagged(
        tag_returns(known, hidden, lost, reengagements_attributed, reengagements_network), as_of
    )
