"""Why stored figures changed, and rows of the timeline that contradict themselves."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.config import DEFAULT
from winback.jobs.lifecycle import COHORT_MART_BUILD_SQL, stages, timeline_sql
from winback.operators.cohorts import DIMENSIONS
from winback.operators.timeline import RETURN_COLUMNS, timeline_from_tagged
from winback.plans.stages import Stages
from winback.sources import DeliveredInputs, Inputs

FIGURES = {"installs": "installs", "payers": "payers_all", "revenue": "revenue_all"}


def restated_cohorts(before: DataFrame, with_purchases: DataFrame, after: DataFrame) -> DataFrame:
    """Cohorts whose installs, payers or revenue differ between two states of the mart.

    ``with_purchases`` is the earlier mart with all purchases known since, so the step from ``before`` to
    it is what late purchases changed, and the rest is due to new installs and returns.
    """
    marts = {"before": before, "with_purchases": with_purchases, "after": after}
    stacked = None
    for name, mart in marts.items():
        rows = mart.select(*DIMENSIONS, F.lit(name).alias("mart"), *[F.col(c).alias(f) for f, c in FIGURES.items()])
        stacked = rows if stacked is None else stacked.unionByName(rows)

    def of(figure: str, mart: str):
        # A mart holds a cohort once at most, so nothing is added up here.
        return F.coalesce(F.max(F.when(F.col("mart") == mart, F.col(figure))), F.lit(0)).alias(f"{figure}_{mart}")

    # Grouping takes nulls in keys as equal, which a join would not.
    cohorts = stacked.groupBy(*DIMENSIONS).agg(
        *[of(f, m) for f in FIGURES for m in marts], *[F.bool_or(F.col("mart") == m).alias(f"in_{m}") for m in ("before", "after")]
    )
    differs = (
        (F.col("installs_before") != F.col("installs_after"))
        | (F.col("payers_before") != F.col("payers_after"))
        | (F.abs(F.col("revenue_after") - F.col("revenue_before")) >= 0.005)
    )
    status = F.when(~F.col("in_before"), "new").when(~F.col("in_after"), "gone").otherwise("changed")
    changed = cohorts.where((F.col("in_before") != F.col("in_after")) | (F.col("in_before") & F.col("in_after") & differs))
    return changed.select(
        *DIMENSIONS, status.alias("status"), "installs_before", "installs_after",
        "payers_before", "payers_with_purchases", "payers_after", "revenue_before", "revenue_with_purchases", "revenue_after",
    )


def mart_restatement_report(spark: SparkSession, root: str, earlier: date = date(2023, 9, 1)) -> DataFrame:
    """What changed in the cohort mart since the refresh of an earlier day, and through which data."""
    inputs, config = DeliveredInputs(spark, root, earlier), DEFAULT.with_(as_of=earlier)
    before = Stages(inputs, config)
    late = Stages(inputs, config, timeline=before.return_timeline, purchases=Inputs(spark, root).purchases)
    return restated_cohorts(before.cohort_mart, late.cohort_mart, stages(spark, root).cohort_mart)


def _mart_sql(purchases: str) -> str:
    """The mart of 2023-09-01 over the data delivered before, with the purchases given."""
    delivered = {t: "month" for t in ("paid_reinstalls", "organic_reinstalls", "retargeting_conversions")}
    delivered |= {t: "install_time" for t in ("hidden_returns", "reengagements_attributed", "reengagements_network")}
    delivered["users"] = "install_datetime"
    views = [f"{t} AS (SELECT * FROM main.{t} WHERE {c} < DATE '2023-09-01')" for t, c in delivered.items()]
    views += [f"activity_snapshots AS (SELECT * FROM main.activity_snapshots WHERE hour < epoch(DATE '2023-09-01'))", f"purchases AS ({purchases})"]
    mart = COHORT_MART_BUILD_SQL.replace("TIMESTAMP '2023-12-01 00:00:00'", "TIMESTAMP '2023-09-01 00:00:00'")
    return f"(WITH {', '.join(views)} SELECT * FROM ({mart}))"


_KEYS = ", ".join(DIMENSIONS)
MART_RESTATEMENT_REPORT_SQL = f"""
WITH m AS (
  SELECT {_KEYS}, 'b' AS mart, installs AS i, payers_all AS p, revenue_all AS r FROM {_mart_sql("SELECT * FROM main.purchases WHERE received_at < DATE '2023-09-01'")}
  UNION ALL SELECT {_KEYS}, 'p', installs, payers_all, revenue_all FROM {_mart_sql("SELECT * FROM main.purchases")}
  UNION ALL SELECT {_KEYS}, 'a', installs, payers_all, revenue_all FROM ({COHORT_MART_BUILD_SQL})),
c AS (SELECT {_KEYS}, count(*) FILTER (mart = 'b') AS in_b, count(*) FILTER (mart = 'a') AS in_a,
    coalesce(sum(i) FILTER (mart = 'b'), 0) AS ib, coalesce(sum(i) FILTER (mart = 'a'), 0) AS ia,
    coalesce(sum(p) FILTER (mart = 'b'), 0) AS pb, coalesce(sum(p) FILTER (mart = 'p'), 0) AS pp, coalesce(sum(p) FILTER (mart = 'a'), 0) AS pa,
    coalesce(sum(r) FILTER (mart = 'b'), 0) AS rb, coalesce(sum(r) FILTER (mart = 'p'), 0) AS rp, coalesce(sum(r) FILTER (mart = 'a'), 0) AS ra
  FROM m GROUP BY ALL)
SELECT {_KEYS}, CASE WHEN in_b = 0 THEN 'new' WHEN in_a = 0 THEN 'gone' ELSE 'changed' END AS status,
  CAST(ib AS BIGINT), CAST(ia AS BIGINT), CAST(pb AS BIGINT), CAST(pp AS BIGINT), CAST(pa AS BIGINT), rb, rp, ra
FROM c WHERE in_a + in_b > 0 AND (in_a <> in_b OR ib <> ia OR pb <> pa OR abs(ra - rb) >= 0.005)
"""


def contradictions(timeline: DataFrame) -> DataFrame:
    """Timeline rows dated on another day than their time, or ending before they start."""
    rows = timeline.select(
        "app_short", "user_id", "install_date", "install_time", "switch_date", "reinstall_type",
        (~F.col("install_date").eqNullSafe(F.col("install_time").cast("date"))).alias("wrong_day"),
        F.coalesce(F.col("switch_date") < F.col("install_time"), F.lit(False)).alias("ends_before_start"),
    )
    return rows.where("wrong_day or ends_before_start")


def timeline_consistency_audit(spark: SparkSession, root: str, as_of: date = date(2023, 11, 1)) -> DataFrame:
    """Contradictory timeline rows once the second source of hidden returns is taken in."""
    s = stages(spark, root)
    local = s.inputs.table("hidden_returns_local").select(*RETURN_COLUMNS, F.lit("hidden").alias("reinstall_type"))
    return contradictions(timeline_from_tagged(s.tagged_returns.unionByName(local), as_of))


_BOTH_HIDDEN = "(SELECT * FROM hidden_returns UNION ALL SELECT * FROM hidden_returns_local)"
TIMELINE_CONSISTENCY_AUDIT_SQL = f"""
SELECT app_short, user_id, install_date, install_time, switch_date, reinstall_type,
  install_date IS DISTINCT FROM CAST(install_time AS DATE) AS wrong_day, coalesce(switch_date < install_time, false) AS ends_before_start
FROM ({timeline_sql(as_of="2023-11-01", hidden=_BOTH_HIDDEN)}) t
WHERE install_date IS DISTINCT FROM CAST(install_time AS DATE) OR switch_date < install_time
"""
