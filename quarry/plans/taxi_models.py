"""Fare model search: a leaderboard of regression families by five-fold cross-validation.

A hosted automated search is replaced by a fixed candidate list evaluated
with MLlib's CrossValidator on a seeded fold column, over one cached feature table; the best
candidate by cross-validated RMSE is refitted on all training rows, saved and scored on the
held-out 20% by WAPE (sum of absolute errors over the sum of amounts).
"""

from __future__ import annotations

import math

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_unit
from quarry.plans import registry
from quarry.plans.taxi import prepare_trips
from quarry.sources import read_table

FEATURES = ["vendorID", "passengerCount", "tripDistance", "month_num", "day_of_month", "day_of_week", "hour_of_day"]
LABEL = "totalAmount"
FOLDS = 5
#: Trips per training task. Tree ensembles take hundreds of short passes, where starting tasks is most of the time.
TRIPS_PER_TASK = 200_000


def candidates() -> dict:
    return {"linear_regression": LinearRegression(featuresCol="features", labelCol=LABEL),
            "random_forest": RandomForestRegressor(featuresCol="features", labelCol=LABEL, numTrees=20, maxDepth=6, seed=0),
            "gradient_boosted_trees": GBTRegressor(featuresCol="features", labelCol=LABEL, maxIter=20, maxDepth=4, seed=0)}


def wape(scored: DataFrame) -> float:
    row = scored.agg(F.sum(F.abs(F.col(LABEL) - F.col("prediction"))).alias("e"), F.sum(LABEL).alias("y")).first()
    return row["e"] / row["y"] if row["y"] else None


def model_rows(trips: DataFrame) -> DataFrame:
    """Prepared trips as a feature vector, the amount and the number ``u`` that splits them."""
    tasks = max(trips.sparkSession.sparkContext.defaultParallelism, math.ceil(trips.count() / TRIPS_PER_TASK))
    data = prepare_trips(trips.repartition(tasks, "trip_id")).withColumn("u", seeded_unit("trip_id", 0))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        data.withColumns({c: F.col(c).cast("double") for c in FEATURES})).select("features", LABEL, "u")


def taxi_fare_model_search(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated RMSE and held-out WAPE per model family; the best is saved and logged."""
    data = model_rows(read_table(spark, folder, "taxi_trips"))
    train = data.filter(F.col("u") >= 0.2).withColumn("fold", (F.floor((F.col("u") - 0.2) / 0.8 * FOLDS)).cast("int")).cache()
    test = data.filter(F.col("u") < 0.2)
    rmse = RegressionEvaluator(labelCol=LABEL, metricName="rmse")
    rows = []
    fitted = {}
    for name, est in candidates().items():
        cv = CrossValidator(estimator=est, estimatorParamMaps=ParamGridBuilder().build(), evaluator=rmse,
                            foldCol="fold", numFolds=FOLDS, parallelism=FOLDS, seed=0)
        cvm = cv.fit(train)
        model = cvm.bestModel
        score = wape(model.transform(test))
        rows.append((name, float(cvm.avgMetrics[0]), score))
        fitted[name] = model
        registry.log_run(spark, "taxi-fare-search", name, {"folds": FOLDS}, {"RMSE": cvm.avgMetrics[0], "WAPE": score})
    best = min(rows, key=lambda r: (r[1], r[0]))[0]
    version, _ = registry.register_model(spark, fitted[best], "taxi_fare_best")
    registry.log_run(spark, "taxi-fare-search", "taxi_fare_best", {"model": best}, {n: c for n, c, _ in rows if n == best}, version)
    train.unpersist()
    return spark.createDataFrame([(n, c, w, n == best) for n, c, w in rows],
                                 "model string, cv_rmse double, test_wape double, is_best boolean")
