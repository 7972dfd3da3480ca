"""Scalar column helpers.

Everything here is zone-free: timestamps are ``timestamp_ntz`` and epoch
numbers are read as UTC wall-clock time, so results never depend on the
session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

# Accepted time text: "YYYY-MM-DD HH:MM:SS" with an optional dot and 1 to 6 digits.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time_text(c: Column | str, data_type: DataType | None = None) -> Column:
    """Parse a feed time text into ``timestamp_ntz``; anything malformed is NULL.

    Only the exact form ``YYYY-MM-DD HH:MM:SS[.f{1,6}]`` naming a real calendar
    time parses; empty text, ``n/a``, impossible dates and padded text give NULL.
    Columns that are already typed are only cast.
    """
    col = _col(c)
    if data_type is not None and not isinstance(data_type, StringType):
        return col.cast("timestamp_ntz")
    return F.when(col.rlike(TIME_TEXT_PATTERN), col.try_cast("timestamp_ntz"))


def to_ntz(c: Column | str) -> Column:
    return _col(c).cast("timestamp_ntz")


def epoch() -> Column:
    """1970-01-01 00:00:00 as a zone-free timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_ms_to_exact_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds as a zone-free timestamp, keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(c), epoch())


def epoch_seconds_to_timestamp(c: Column | str) -> Column:
    """Whole epoch seconds as a zone-free timestamp (UTC wall clock)."""
    return F.timestamp_add("SECOND", _col(c), epoch())


def int_div(c: Column | str, divisor: int) -> Column:
    """Integer division truncating toward zero, exact for any ``long``."""
    return (_col(c).cast("decimal(20,0)") / F.lit(divisor)).cast("long")


def epoch_ms_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds cut to whole seconds (``ms div 1000``), as a zone-free timestamp."""
    return epoch_seconds_to_timestamp(int_div(c, 1000))


def midnight_epoch_seconds(d: Column | str) -> Column:
    """Epoch seconds of a date's midnight, read as UTC."""
    return F.unix_date(_col(d)).cast("long") * F.lit(SECONDS_PER_DAY)


def day_diff(end: Column | str, start: Column | str) -> Column:
    """Calendar days from ``start`` to ``end`` (midnights crossed)."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date"))


def month_start(c: Column | str) -> Column:
    return F.trunc(_col(c).cast("date"), "month")


def asc_last(*cols: str | Column) -> list[Column]:
    """Ascending sort keys with NULLs last."""
    return [_col(c).asc_nulls_last() for c in cols]


def dormancy_bucket(days: Column | str, edges: Sequence[int]) -> Column:
    """Label days away as ``lo-hi`` buckets between the edges and ``last+``.

    Values below the first edge (and NULL) give NULL.
    """
    d = _col(days)
    expr = None
    bounds = list(edges)
    for i, lo in enumerate(bounds):
        if i + 1 < len(bounds):
            hi = bounds[i + 1] - 1
            cond, label = d.between(lo, hi), f"{lo}-{hi}"
        else:
            cond, label = d >= lo, f"{lo}+"
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def relabel(c: Column | str, mapping: Iterable[tuple[str, str]]) -> Column:
    """Replace listed values; every other value, NULL included, is unchanged."""
    col = _col(c)
    expr = None
    for old, new in mapping:
        expr = F.when(col == old, F.lit(new)) if expr is None else expr.when(col == old, F.lit(new))
    return col if expr is None else expr.otherwise(col)


def collapse_long_tail(c: Column | str, keep: Sequence[str], other: str = "Other") -> Column:
    """Keep listed values exactly (case-sensitive); anything else, NULL included, is ``other``."""
    col = _col(c)
    return F.when(col.isin(list(keep)), col).otherwise(F.lit(other))
