"""Customers who are about to stop ordering.

A customer churns at a day when no order follows within 180 days. The model learns from the
customers as they stood 180 days before the last order in the table, whose outcome is known, and
scores them as they stand at that last order.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_unit
from quarry.operators.evaluation import binary_summary, class_probability
from quarry.plans import registry
from quarry.sources import read_table

MODEL_NAME = "customer_churn"
CHURN_DAYS = 180
RECENT_DAYS = [90, 180, 365]
NUMBERS = ["since_last", "rhythm", "overdue", "orders", "value", "balance", *[f"orders_{days}" for days in RECENT_DAYS]]


def customer_state(orders: DataFrame, customers: DataFrame, day) -> DataFrame:
    """Order habits of every customer with an order up to ``day``, beside their balance and segment.

    Customers without a row in ``customers`` have balance 0 and segment 'unknown'.
    """
    age = F.datediff(F.lit(day), "o_orderdate")
    habits = orders.withColumn("age", age).filter("age >= 0").groupBy("o_custkey").agg(
        F.min("age").alias("newest"), F.max("age").alias("oldest"), F.count("*").alias("n"),
        F.log1p(F.greatest(F.coalesce(F.sum("o_totalprice"), F.lit(0.0)), F.lit(0.0))).alias("value"),
        *[F.log1p(F.count_if(F.col("age") < days)).alias(f"orders_{days}") for days in RECENT_DAYS])
    # Days between orders; a single order tells only how long nothing followed it.
    rhythm = (F.col("oldest") - F.when(F.col("n") > 1, F.col("newest")).otherwise(0)) / F.greatest(F.col("n") - 1, F.lit(1))
    known = customers.select(F.col("c_custkey").alias("o_custkey"), "c_acctbal", "c_mktsegment")
    return habits.join(known, "o_custkey", "left").select(
        "o_custkey", F.log1p("newest").alias("since_last"), F.log1p(rhythm).alias("rhythm"),
        (F.log1p("newest") - F.log1p(rhythm)).alias("overdue"), F.log1p("n").alias("orders"), "value",
        (F.coalesce("c_acctbal", F.lit(0.0)) / 1000).alias("balance"), *[f"orders_{days}" for days in RECENT_DAYS],
        F.coalesce("c_mktsegment", F.lit("unknown")).alias("segment"))


def churn_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="segment", outputCol="segment_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="segment_index", outputCol="segment_vector"),
        VectorAssembler(inputCols=NUMBERS, outputCol="numbers"),
        StandardScaler(inputCol="numbers", outputCol="scaled", withMean=True),
        VectorAssembler(inputCols=["scaled", "segment_vector"], outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=100)])


def churn_scores(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Churn probability of every customer at the day of the last order.

    The registered model's run holds the AUC on 30% of the customers, which a first fit leaves out. Without
    any order older than 180 days there is nothing to learn from; every customer then gets 0.5.
    """
    spark = orders.sparkSession
    known = orders.filter("o_custkey is not null and o_orderdate is not null").withColumn("o_orderdate", F.to_date("o_orderdate"))
    latest, cut = known.agg(F.max("o_orderdate").alias("d")).select("d", F.date_sub("d", CHURN_DAYS)).first()
    now = customer_state(known, customers, latest)
    stayed = known.filter(F.col("o_orderdate") > F.lit(cut)).select("o_custkey").distinct().withColumn("label", F.lit(0.0))
    past = customer_state(known, customers, cut).join(stayed, "o_custkey", "left").fillna(1.0, "label").cache()
    if past.isEmpty():
        return now.select("o_custkey", F.lit(0.5).alias("churn_probability"), F.lit(0).alias("prediction"))
    held_out = seeded_unit("o_custkey") < 0.3
    seen, unseen = past.filter(~held_out), past.filter(held_out)
    auc = None if seen.isEmpty() or unseen.isEmpty() else binary_summary(churn_pipeline().fit(seen).transform(unseen))["auc"]
    model = churn_pipeline().fit(past)
    version, _ = registry.register_model(spark, model, MODEL_NAME)
    registry.log_run(spark, "customer-churn", MODEL_NAME, {"churn_days": CHURN_DAYS}, {"AUC": auc}, model_version=version)
    past.unpersist()
    scored = model.transform(now).withColumn("churn_probability", class_probability())
    return scored.select("o_custkey", "churn_probability", (F.col("churn_probability") > 0.5).cast("int").alias("prediction"))


def customer_churn_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Which customers will place no order in the next 180 days."""
    return churn_scores(read_table(spark, folder, "orders"), read_table(spark, folder, "customer"))
