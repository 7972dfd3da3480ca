"""Models are checked on cohorts held out in time."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.conftest import data_dir
from winback.jobs import models


@pytest.fixture(scope="module")
def medium():
    return data_dir("sf0.01")


def _auc(df, score, label):
    test = df.where("split = 'test'").withColumn(label, F.col(label).cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label).evaluate(test)


def test_payer_propensity_learns_from_activity_but_not_from_payments(spark):
    # Made-up installs of 2022 and 2023: the more active, the likelier they pay, always in the first week.
    rng = random.Random(1)
    rows = []
    for i in range(2_000):
        active = rng.randrange(8)
        paid = float(rng.random() < active / 8)
        rows.append((f"a{i % 2}", str(i), date(2022 + i % 2, 6, 1), "DE", "organic", float(active), paid, paid))
    installs = spark.createDataFrame(rows, "app_short string, user_id string, install_date date, country string, source string, active_days_7 double, revenue_7 double, revenue_30 double")
    scored = models.payer_scores(installs)
    assert 0.75 < _auc(scored, "p_pay", "paid_30") < 0.9
    # Players alike in all but their payments get the same score.
    assert scored.groupBy("app_short", "active_days_7").agg((F.max("p_pay") - F.min("p_pay")).alias("gap")).where("gap > 1e-9").count() == 0


def test_payer_propensity_meets_the_share_of_payers_in_later_cohorts(spark, medium):
    share = models.payer_propensity_model(spark, medium).where("split = 'test'").agg(F.avg("p_pay"), F.avg("paid_30")).first()
    assert abs(share[0] - share[1]) < 0.05


def test_ltv_forecast_tracks_actual_revenue(spark, medium):
    test = models.ltv_forecast_model(spark, medium).where("split = 'test'")
    assert test.stat.corr("revenue_365", "predicted_revenue_365") > 0.3


def test_return_likelihood_scores_lapsed_users(spark, medium):
    out = models.return_likelihood_model(spark, medium)
    assert _auc(out, "p_return", "returned_90") > 0.5
    scored = out.where("split = 'score'")
    assert scored.count() > 0
    assert scored.where("days_away < 30 OR p_return < 0 OR p_return > 1").count() == 0


def test_lapsed_months_match_brute_force(spark):
    # Made-up activity of 40 users; some of it, and some returns, lie after the as-of day.
    rng, as_of = random.Random(3), date(2023, 12, 1)
    events = [(f"u{rng.randrange(40)}", datetime(2022, 1, 1) + timedelta(hours=rng.randrange(24 * 760)), rng.random() < 0.5) for _ in range(200)]
    starts = [date(2022 + m // 12, m % 12 + 1, 1) for m in range(24)]
    expected = set()
    for user in {u for u, _, _ in events}:
        days = [(t.date(), back) for u, t, back in events if u == user]
        for start in starts:
            before = [day for day, _ in days if day < start]
            if before and (away := (start - max(before)).days) >= 30:
                end = start + timedelta(days=90)
                label = float(any(back and start <= day < end for day, back in days)) if end <= as_of else None
                expected.add(("a", user, start, float(away), float(sum(back for day, back in days if day < start)), label))

    def rows(back):
        return spark.createDataFrame([("a", u, t) for u, t, b in events if b == back], "app_short string, user_id string, ts timestamp_ntz")

    found = [tuple(r) for r in models.lapsed_months(models.active_months(rows(False), rows(True)), as_of).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_return_model_computes_its_examples_once_and_learns_from_each(spark):
    # Made-up examples, many of them alike: the longer away, the less likely a return.
    rng = random.Random(5)
    rows = [("a", float(away := rng.randrange(30, 60)), float(rng.randrange(3)), float(rng.random() < 15 / away)) for _ in range(3_000)]
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(days):
        computed.add(1)
        return days

    examples = spark.createDataFrame(rows, "app_short string, days_away double, returns_before double, label double")
    model = models.return_model(examples.withColumn("days_away", counted("days_away")))
    assert computed.value == len(rows)
    # The same as learning from single examples.
    features = VectorAssembler(inputCols=["days_away", "log_days_away", "returns_before"], outputCol="features")
    single = features.transform(examples.withColumn("log_days_away", F.log1p("days_away")))
    plain = LogisticRegression(maxIter=50, regParam=0.01).fit(single)
    chance = vector_to_array("probability")[1]
    ours = {tuple(r[:2]): r[2] for r in model.transform(examples).select("days_away", "returns_before", chance).distinct().collect()}
    theirs = {tuple(r[:2]): r[2] for r in plain.transform(single).select("days_away", "returns_before", chance).distinct().collect()}
    assert ours.keys() == theirs.keys() and max(abs(ours[k] - theirs[k]) for k in ours) < 1e-4
