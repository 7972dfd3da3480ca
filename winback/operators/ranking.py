"""Exact ranking within groups that never funnels a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_cols: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group under ``order`` (which must be a total order).

    Round one keeps the top k of each (group, hash bucket of ``salt_cols``),
    so a large group is spread over ``buckets`` tasks; round two ranks at most
    ``buckets * k`` survivors per group.  The global top k of a group is always
    among the per-bucket top k, so the result is exact.
    """
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(*salt_cols), F.lit(buckets)))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        salted.withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= k)
        .withColumn(rank_col, F.row_number().over(final))
        .where(F.col(rank_col) <= k)
        .drop("_bucket", "_local")
    )


def rank_within_groups(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Row number within each group under ``order`` (a total order), for groups of any size.

    The rows are range-partitioned and sorted by (group, order) across all
    tasks.  Each task numbers its rows; a small table of (task, group) counts
    gives every task the number of the group's rows held by earlier tasks,
    which is added to the local number.
    """
    sorted_df = df.orderBy(*[F.col(c).asc_nulls_last() for c in group_cols], *order).withColumn(
        "_pid", F.spark_partition_id()
    ).withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per (task, group) present: bounded by tasks + groups, so it is broadcast.
    joined = sorted_df.join(F.broadcast(offsets.select("_pid", *group_cols, "_offset", "_first")), ["_pid", *group_cols])
    return joined.withColumn(rank_col, (F.col("_mid") - F.col("_first") + F.col("_offset") + 1).cast("long")).drop(
        "_pid", "_mid", "_offset", "_first"
    )
