"""Load coverage of the known-returns table: which (app, day) slices hold rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def coverage_matrix(slices: DataFrame, apps: Sequence[str]) -> DataFrame:
    """Day x app table: 1 where the slice holds rows, NULL elsewhere; days with no row at all are absent.

    ``slices`` holds (app_short, install_date) pairs; the pivot values are
    the given app list, so the output columns are fixed.
    """
    return (
        slices.where(F.col("install_date").isNotNull())
        .groupBy("install_date")
        .pivot("app_short", list(apps))
        .agg(F.max(F.lit(1)))
        .select("install_date", *[F.col(a).cast("int").alias(a) for a in apps])
    )


def slice_grid(spark: SparkSession, apps: Sequence[str], start: date, end: date) -> DataFrame:
    """Every (app, day) pair of a request (apps x calendar days), built on Spark."""
    apps_df = spark.createDataFrame([(a,) for a in apps], "app_short string")
    return apps_df.select("app_short", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("install_date"))


def missing_slices(slices: DataFrame, grid: DataFrame) -> DataFrame:
    """Requested (app, day) slices without any row."""
    present = slices.select("app_short", "install_date").distinct()
    return grid.join(present, ["app_short", "install_date"], "left_anti")
