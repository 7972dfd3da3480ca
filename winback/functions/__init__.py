"""Column expressions shared by the operators (all built-in, JVM-side)."""

from winback.functions.columns import (
    asc_last,
    collapse_long_tail,
    day_diff,
    dormancy_bucket,
    epoch_ms_to_timestamp,
    epoch_seconds_to_timestamp,
    int_div,
    midnight_epoch_seconds,
    month_start,
    parse_time_text,
    relabel,
    to_ntz,
)

__all__ = [
    "asc_last",
    "collapse_long_tail",
    "day_diff",
    "dormancy_bucket",
    "epoch_ms_to_timestamp",
    "epoch_seconds_to_timestamp",
    "int_div",
    "midnight_epoch_seconds",
    "month_start",
    "parse_time_text",
    "relabel",
    "to_ntz",
]
