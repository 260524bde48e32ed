"""Explanations of a forest against the definition, on a table small enough for all orders."""

from itertools import permutations

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from quarry.operators.tree_shapley import explain_forest
from quarry.plans import flight_models
from quarry.plans.flights import flights


def test_equals_the_mean_over_all_orders(spark):
    rng = np.random.default_rng(3)
    data = [(i, [float(v) for v in rng.integers(0, 5, 5)]) for i in range(120)]
    rows = spark.createDataFrame([(i, x, float(x[0] * x[1] + 3 * (x[2] > 2) > 6)) for i, x in data], "id long, x array<double>, label double")
    rows = rows.withColumn("features", array_to_vector("x"))
    model = RandomForestClassifier(numTrees=6, maxDepth=4, seed=2).fit(rows)
    inputs = {"pair": [0, 3], "one": [1], "two": [2], "idle": [4]}
    out = explain_forest(model, rows, rows.filter("id < 4"), "id", inputs).collect()
    matrix = np.array([x for _, x in data])
    # Every mixture of an explained row and a training row, for every set of known inputs.
    mixed = [(i, s, np.where(np.isin(np.arange(5), [c for j, g in enumerate(inputs.values()) if s >> j & 1 for c in g]), matrix[i], z).tolist())
             for i in range(4) for s in range(16) for z in matrix]
    scored = model.transform(spark.createDataFrame(mixed, "id long, known int, x array<double>").withColumn("features", array_to_vector("x")))
    mean = {(r.id, r.known): r.p for r in scored.groupBy("id", "known").agg(F.avg(vector_to_array("probability")[1]).alias("p")).collect()}
    for r in out:
        j, total = list(inputs).index(r.feature), 0.0
        for order in permutations(range(4)):
            before = sum(1 << k for k in order[:order.index(j)])
            total += mean[r.id, before | 1 << j] - mean[r.id, before]
        assert r.contribution == pytest.approx(total / 24, abs=1e-9)
        assert (r.base_value, r.prediction) == (pytest.approx(mean[r.id, 0]), pytest.approx(mean[r.id, 15]))


def test_flight_contributions_add_up_to_the_models_probability(spark, sf001):
    out = flight_models.flight_delay_explanation(spark, sf001).cache()
    rows = flight_models.model_rows(flights(spark, sf001))
    test = rows.filter("split = 'test'")
    assert out.count() == 6 * test.count() and out.select("base_value").distinct().count() == 1
    model = flight_models.delay_forest(spark, rows)
    own = model.transform(test).select("flight_id", vector_to_array("probability")[1].alias("p"))
    sums = out.groupBy("flight_id").agg((F.sum("contribution") + F.first("base_value")).alias("total"), F.first("delay_probability").alias("given"))
    worst = sums.join(own, "flight_id").agg(F.max(F.abs(F.col("total") - F.col("p"))), F.max(F.abs(F.col("given") - F.col("p")))).first()
    assert max(worst) < 1e-6
    mean = model.transform(rows.filter("split = 'train'")).agg(F.avg(vector_to_array("probability")[1])).first()[0]
    assert abs(out.first().base_value - mean) < 1e-9


def test_delay_models_meet_their_bounds(spark, sf001):
    values = {r.metric: r.value for r in flight_models.flight_delay_training(spark, sf001).collect()}
    assert values["auc"] > 0.55 and values["n_train"] > values["n_test"] > 0
    surface = flight_models.delay_response_surface(spark, sf001)
    origins = flights(spark, sf001).select("ORIGIN").distinct().count()
    found = surface.agg(F.count("*"), F.min("p_delay"), F.max("p_delay")).first()
    assert found[0] == 24 * origins and 0 <= found[1] < found[2] <= 1
