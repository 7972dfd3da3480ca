"""Coverage of the known-returns slices over the default backfill request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winback.config import BACKFILL_APPS, DEFAULT
from winback.jobs.lifecycle import KNOWN_RETURNS_CTE, stages
from winback.operators import coverage


def _slices(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).known_returns.select("app_short", "install_date").distinct()


def coverage_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Day x app presence table of the known-returns slices."""
    return coverage.coverage_matrix(_slices(spark, root), DEFAULT.backfill_apps)


COVERAGE_MATRIX_SQL = f"""
SELECT install_date, {", ".join(f"max(CASE WHEN app_short = '{a}' THEN 1 END) AS {a}" for a in BACKFILL_APPS)}
FROM ({KNOWN_RETURNS_CTE}) k GROUP BY install_date
"""


def missing_slices(spark: SparkSession, root: str) -> DataFrame:
    """Slices of the default apps and days that hold no known returns, days empty for every app included."""
    c = DEFAULT
    grid = coverage.slice_grid(spark, c.backfill_apps, c.backfill_start, c.backfill_end)
    return coverage.missing_slices(_slices(spark, root), grid)


MISSING_SLICES_SQL = f"""
WITH apps AS (SELECT unnest([{", ".join(f"'{a}'" for a in BACKFILL_APPS)}]) AS app_short),
days AS (SELECT CAST(d AS DATE) AS install_date FROM range(DATE '2021-01-01', DATE '2023-10-01', INTERVAL 1 DAY) t(d))
SELECT a.app_short, d.install_date FROM apps a CROSS JOIN days d
WHERE NOT EXISTS (SELECT 1 FROM ({KNOWN_RETURNS_CTE}) k WHERE k.app_short = a.app_short AND k.install_date = d.install_date)
"""
