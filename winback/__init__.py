"""winback: Spark jobs for app user lifecycles and revenue attribution.

The library turns reinstall feeds, activity snapshots, install records, id
mappings and purchases into a per-user timeline of returns, credits purchases
to installs and returns over fixed horizons, and rolls the result up into a
monthly cohort mart.  Every step is a DataFrame transformation; the modules in
``winback.plans`` are the jobs that write tables.
"""

from winback.config import LifecycleConfig

__all__ = ["LifecycleConfig"]
