"""Predictive models on the lifecycle tables (Spark ML pipelines).

All features are built with DataFrame operations; the models are Spark ML
estimators trained on older cohorts whose outcome windows are complete and
evaluated on later cohorts held out in time.  Each job returns one scored
row per example with its split ('train', 'test' or 'score').
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winback.config import DEFAULT
from winback.functions import collapse_long_tail, epoch_ms_to_timestamp
from winback.jobs.activity import midnight_snapshots
from winback.jobs.lifecycle import stages
from winback.plans.store import materialize

CATEGORICAL = ["app_short", "country", "source"]


def _categorical_stages(cols):
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in cols]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in cols], outputCols=[f"{c}_vec" for c in cols], handleInvalid="keep")
    return idx + [enc]


def _install_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per cohort install: app, collapsed country and source, first-week activity and revenue."""
    s = stages(spark, root)
    c = s.config
    ir = s.install_revenue.select(
        "app_short",
        "user_id",
        "install_date",
        collapse_long_tail("country_code", c.kept_countries).alias("country"),
        collapse_long_tail("media_source", c.kept_sources).alias("source"),
        F.coalesce(F.col("revenue_7"), F.lit(0)).cast("double").alias("revenue_7"),
        F.coalesce(F.col("revenue_30"), F.lit(0)).cast("double").alias("revenue_30"),
        F.coalesce(F.col("revenue_365"), F.lit(0)).cast("double").alias("revenue_365"),
    )
    seen = midnight_snapshots(spark, root).select("app_short", F.col("event_user").alias("user_id"), "day").distinct()
    week = (
        ir.select("app_short", "user_id", "install_date")
        .join(seen, ["app_short", "user_id"])
        .where(F.col("day").between(F.col("install_date"), F.date_add("install_date", 6)))
        .groupBy("app_short", "user_id")
        .agg(F.count(F.lit(1)).cast("double").alias("active_days_7"))
    )
    return ir.join(week, ["app_short", "user_id"], "left").fillna(0.0, ["active_days_7"])


# Installs before this day train the models; later ones are held out.
TRAIN_BEFORE = dt.date(2023, 1, 1)


def payer_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that an install pays within 30 days, from app, country, source and first-week activity."""
    return payer_scores(_install_features(spark, root))


def payer_scores(installs: DataFrame) -> DataFrame:
    """Train on older installs and score all of them.

    First-week activity is the number of days seen in the midnight snapshots.
    What was spent in that week is part of the answer, so the model does not see it.
    """
    data = installs.withColumn("label", (F.col("revenue_30") > 0).cast("double"))
    split = F.when(F.col("install_date") < F.lit(TRAIN_BEFORE), "train").otherwise("test")
    data = data.withColumn("split", split)
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["active_days_7"], outputCol="features"
    )
    model = Pipeline(stages=_categorical_stages(CATEGORICAL) + [assembler, LogisticRegression(maxIter=50, regParam=0.01)]).fit(
        data.where(F.col("split") == "train")
    )
    scored = model.transform(data)
    return scored.select(
        "app_short", "user_id", "install_date", "country", "source", "active_days_7", "revenue_7",
        F.col("label").cast("int").alias("paid_30"),
        vector_to_array("probability")[1].alias("p_pay"),
        "split",
    )


def ltv_forecast_model(spark: SparkSession, root: str) -> DataFrame:
    """365-day revenue forecast from first-week revenue and install attributes.

    Only cohorts installed at least 365 days before the as-of date have a
    complete target; younger installs are scored.
    """
    as_of = DEFAULT.as_of
    complete = F.col("install_date") <= F.lit(as_of - dt.timedelta(days=365))
    data = _install_features(spark, root).withColumn(
        "split",
        F.when(complete & (F.col("install_date") < F.lit(dt.date(2022, 7, 1))), "train")
        .when(complete, "test")
        .otherwise("score"),
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["revenue_7", "active_days_7"], outputCol="features"
    )
    gbt = GBTRegressor(labelCol="revenue_365", maxIter=30, maxDepth=4, seed=7)
    model = Pipeline(stages=_categorical_stages(CATEGORICAL) + [assembler, gbt]).fit(data.where(F.col("split") == "train"))
    return model.transform(data).select(
        "app_short", "user_id", "install_date", "revenue_7",
        F.when(complete, F.col("revenue_365")).alias("revenue_365"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_revenue_365"),
        "split",
    )


RETURN_WINDOW_DAYS = 90
LAPSE_DAYS = 30


def active_months(seen: DataFrame, returns: DataFrame) -> DataFrame:
    """Months in which a user was active, each with what is known until the next one.

    ``seen`` and ``returns`` hold (app_short, user_id, ts).  Per (app, user, month): the last active
    day, all returns so far, the next active month, and the first return after this month, if it
    falls into the next four active ones.
    """
    keys = ["app_short", "user_id"]
    day = F.col("ts").cast("date")
    events = seen.select(*keys, day.alias("day"), F.lit(None).cast("date").alias("returned")).unionByName(
        returns.select(*keys, day.alias("day"), day.alias("returned"))
    )
    months = events.groupBy(*keys, F.trunc("day", "month").alias("month")).agg(
        F.max("day").alias("last_day"), F.min("returned").alias("first_return"), F.count("returned").alias("n_returns")
    )
    history = Window.partitionBy(*keys).orderBy("month")
    return months.select(
        *keys, "month", "last_day",
        F.sum("n_returns").over(history.rowsBetween(Window.unboundedPreceding, 0)).cast("double").alias("returns_before"),
        F.lead("month").over(history).alias("next_month"),
        F.min("first_return").over(history.rowsBetween(1, 4)).alias("next_return"),
    )


def lapsed_months(active: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per user and month start, up to the as-of month, at which the user was away for ``LAPSE_DAYS`` or more.

    Each active month alone yields the month starts up to the next one, so nothing is shuffled.
    """
    last_month = F.lit(as_of.replace(day=1))
    until = F.least("next_month", last_month)  # without a next month: the as-of month
    horizon_end = F.date_add("month", RETURN_WINDOW_DAYS)
    returned = F.col("next_return").isNotNull() & (F.col("next_return") < horizon_end)
    return (
        active.where(F.col("month") < last_month)
        .withColumn("month", F.explode(F.sequence(F.add_months("month", 1), until, F.expr("INTERVAL 1 MONTH"))))
        .withColumn("days_away", F.datediff("month", "last_day").cast("double"))
        .where(F.col("days_away") >= LAPSE_DAYS)
        .select(
            "app_short", "user_id", "month", "days_away", "returns_before",
            F.when(horizon_end <= F.lit(as_of), returned.cast("double")).alias("label"),
        )
    )


def lapse_panel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly panel of lapsed users: (app, user, month) with days away, history and whether they returned.

    Activity is every timeline return and every snapshot ``last_active``.
    For each month start M after a user's first activity, ``days_away`` is
    measured from the latest activity before M; ``returned`` is whether a
    timeline return falls in the 90 days from M (NULL when that window is
    not yet complete at the as-of date).
    """
    s = stages(spark, root)
    returns = s.return_timeline.where(F.col("install_time").isNotNull()).select("app_short", "user_id", F.col("install_time").alias("ts"))
    seen = (
        midnight_snapshots(spark, root)
        .where(F.col("last_active").isNotNull())
        .select("app_short", F.col("event_user").alias("user_id"), epoch_ms_to_timestamp("last_active").alias("ts"))
    )
    return lapsed_months(materialize(active_months(seen, returns)), s.config.as_of)


def return_model(examples: DataFrame) -> PipelineModel:
    """Learn ``label`` from (app_short, days_away, returns_before).

    Equal examples are learnt as one that weighs as much as all of them, so the training data stays
    small however many users there are.
    """
    alike = examples.groupBy("app_short", "days_away", "returns_before", "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    alike = materialize(alike)
    n, squares = alike.agg(F.sum("weight"), F.sum(F.col("weight") * F.col("weight"))).first()
    # Spark divides a weighted variance by n - squares / n, not by n - 1.  The penalty applies to
    # features scaled by it, and is set to what it would be for single examples.
    scale = (n - squares / n) / (n - 1) if n and squares < n * n else 1.0
    assembler = VectorAssembler(
        inputCols=["app_short_vec", "days_away", "log_days_away", "returns_before"], outputCol="features"
    )
    log_days = SQLTransformer(statement="SELECT *, log1p(days_away) AS log_days_away FROM __THIS__")
    lr = LogisticRegression(maxIter=50, regParam=0.01 * scale, weightCol="weight")
    return Pipeline(stages=[log_days] + _categorical_stages(["app_short"]) + [assembler, lr]).fit(alike)


def return_likelihood_model(spark: SparkSession, root: str) -> DataFrame:
    """Chance that a lapsed user (30+ days away) returns within 90 days."""
    as_of_month = DEFAULT.as_of.replace(day=1)
    panel = lapse_panel(spark, root)
    split = (
        F.when(F.col("month") == F.lit(as_of_month), "score")
        .when(F.col("label").isNull(), "unlabelled")
        .when(F.col("month") < F.lit(TRAIN_BEFORE), "train")
        .otherwise("test")
    )
    panel = panel.withColumn("split", split).where(F.col("split") != "unlabelled")
    model = return_model(panel.where(F.col("split") == "train"))
    return model.transform(panel).select(
        "app_short", "user_id", "month", "days_away", "returns_before",
        F.col("label").cast("int").alias("returned_90"),
        vector_to_array("probability")[1].alias("p_return"),
        "split",
    )
