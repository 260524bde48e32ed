"""Churn and loan application scores: who gets one, and how good they are."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.operators import metrics
from quarry.plans import customers, loan_models, registry
from quarry.plans.loans import loans
from quarry.sources import read_table


def test_every_customer_with_an_order_is_scored(spark, sf001):
    out = customers.customer_churn_scoring(spark, sf001).cache()
    orders = read_table(spark, sf001, "orders").filter("o_custkey is not null and o_orderdate is not null")
    assert out.count() == orders.select("o_custkey").distinct().count()
    assert out.filter("churn_probability is null or churn_probability not between 0 and 1").count() == 0
    cut = orders.agg(F.date_sub(F.max("o_orderdate"), 180)).first()[0]
    per = orders.groupBy("o_custkey").agg(F.min("o_orderdate").alias("a"), F.max("o_orderdate").alias("b"))
    churned = per.filter(F.to_date("a") <= F.lit(cut)).agg(F.avg((F.to_date("b") <= F.lit(cut)).cast("int"))).first()[0]
    assert abs(out.agg(F.avg("churn_probability")).first()[0] - churned) < 0.15


def test_churn_follows_order_habits(spark):
    end = dt.datetime(2020, 1, 1)
    # Made-up customers: even keys order monthly until the end, odd ones stopped at some point of the two years.
    rows = [(k, end - dt.timedelta(days=30 * m + (0 if k % 2 == 0 else 40 * (k % 17))), 10.0) for k in range(200) for m in range(12)]
    orders = spark.createDataFrame(rows + [(None, end, 1.0), (7, None, 1.0)], "o_custkey long, o_orderdate timestamp_ntz, o_totalprice double")
    nobody = spark.createDataFrame([], "c_custkey long, c_acctbal double, c_mktsegment string")
    scores = {r.o_custkey: r.churn_probability for r in customers.churn_scores(orders, nobody).collect()}
    assert len(scores) == 200 and scores[2] < 0.3 and scores[15] > 0.7
    fresh = orders.filter("o_orderdate > '2019-12-01'")
    assert {r.churn_probability for r in customers.churn_scores(fresh, nobody).collect()} == {0.5}
    assert customers.churn_scores(orders.limit(0), nobody).count() == 0


def test_loan_applications_are_scored_without_their_outcome(spark, data_root):
    folder = f"{data_root}/sf0.1"
    out = loan_models.loan_application_scoring(spark, folder).cache()
    hidden = loans(spark, folder).filter("trim(issue_d) like '%2016'").select("loan_id", "loan_status")
    both = out.join(hidden, "loan_id")
    assert both.count() == out.count() == hidden.count()
    assert out.filter("repay_probability is null").count() == 0
    pairs = both.select((F.col("loan_status") == "Fully Paid").cast("int").alias("y"), F.col("repay_probability").alias("score"),
                        F.lit("all").alias("_g")).filter("y is not null")
    assert metrics.roc_auc(pairs, ["_g"]).first()["auc"] > 0.56
    assert registry.latest_model_path(spark, loan_models.APPLICATION_MODEL) is not None
