"""Arrival-delay models: a random forest with feature importances, a boosted learning curve with
early stopping, and the predicted delay probability over a grid of airports and hours.

Inputs are the encoded flights (schedule fields, departure hour and full one-hot airports). The
one-hot arrays become one MLlib vector per row; feature names come from the sorted level lists,
which are bounded by the number of airports.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import GBTClassifier, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_unit
from quarry.operators.evaluation import binary_summary, class_probability, metric_table
from quarry.operators.stats import attach_totals
from quarry.operators.tree_shapley import explain_forest
from quarry.plans import registry
from quarry.plans.flights import encode_flights, flights, level_index
from quarry.session import publish

NUMERIC = ["MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK", "dep_hour"]
TEST_SHARE = 0.2
VALID_SHARE = 0.4
TREES = 100
MODEL_NAME = "delay_forest"
#: Flights per training task. Trees take several passes each, and every task of a pass reports to the driver.
FLIGHTS_PER_TASK = 200_000
#: Feature values per training task. A flight has one per airport level, so with many airports a task holds fewer flights.
VALUES_PER_TASK = 50_000_000


def model_rows(raw: DataFrame) -> DataFrame:
    """Encoded flights with a feature vector, label and seeded split (20% test)."""
    # Dealt out by id, so that training tasks are even however the table's files are cut.
    n, origins, dests = raw.agg(F.count("*"), F.approx_count_distinct("ORIGIN"), F.approx_count_distinct("DEST")).first()
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, math.ceil(n / FLIGHTS_PER_TASK),
                math.ceil(n * (len(NUMERIC) + origins + dests) / VALUES_PER_TASK))
    enc = encode_flights(raw.repartition(tasks, "flight_id"))
    x = F.concat(F.array(*[F.col(c).cast("double") for c in NUMERIC]),
                 F.transform("origin_onehot", lambda v: v.cast("double")),
                 F.transform("dest_onehot", lambda v: v.cast("double")))
    return (enc.withColumn("features", array_to_vector(x))
            .withColumn("u", seeded_unit("flight_id", 0))
            .withColumn("split", F.when(F.col("u") < TEST_SHARE, "test").otherwise("train")))


def feature_names(raw: DataFrame) -> list[str]:
    origins = [r.value for r in level_index(raw, "ORIGIN").orderBy("idx").collect()]
    dests = [r.value for r in level_index(raw, "DEST").orderBy("idx").collect()]
    return NUMERIC + [f"ORIGIN_{c}" for c in origins] + [f"DEST_{c}" for c in dests]


def train_forest(rows: DataFrame):
    train = rows.filter(F.col("split") == "train").select("features", "label").cache()
    model = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=TREES, seed=0).fit(train)
    return model, train


def _data_mark(rows: DataFrame) -> str:
    """A number that changes when the training rows do, so a stored model is only used for its own table."""
    found = rows.agg(F.count("*"), F.bit_xor(F.xxhash64("flight_id", "label", "features"))).first()
    return f"{found[0]}:{found[1]}"


def delay_forest(spark: SparkSession, rows: DataFrame) -> RandomForestClassificationModel:
    """The registered forest for these rows; trained and registered if there is none yet."""
    mark = _data_mark(rows)
    path = registry.model_path(spark, MODEL_NAME, {"trees": TREES, "data": mark})
    return RandomForestClassificationModel.load(path) if path else _register_forest(spark, rows, mark)


def _register_forest(spark: SparkSession, rows: DataFrame, mark: str) -> RandomForestClassificationModel:
    model, train = train_forest(rows)
    auc = binary_summary(on_time_probability(model, rows.filter("split = 'test'")), score=1 - F.col("p_on_time"))["auc"]
    version, _ = registry.register_model(spark, model, MODEL_NAME)
    registry.log_run(spark, "flight-delay", MODEL_NAME, {"trees": TREES, "data": mark}, {"AUC": auc}, model_version=version)
    train.unpersist()
    return model


def flight_delay_training(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest of arrival delay (missing label counted as delayed), evaluated on 20% held out.

    The held-out departures' on-time probabilities are stored as ``on_time_scores``.
    """
    rows = model_rows(flights(spark, folder))
    model = _register_forest(spark, rows, _data_mark(rows))
    scores = on_time_probability(model, rows.filter("split = 'test'")).select("flight_id", "label", "prediction", "p_on_time", "predicted_delay")
    scores = publish(scores, "on_time_scores")
    s = binary_summary(scores, score=1 - F.col("p_on_time"))
    return metric_table(spark, {"accuracy": s["accuracy"], "auc": s["auc"], "precision": s["precision"], "recall": s["recall"],
                                "n_train": rows.filter("split = 'train'").count(), "n_test": scores.count()})


def on_time_probability(model, rows: DataFrame) -> DataFrame:
    """Scores departures: the probability of arriving on time (class 0) and the predicted class."""
    scored = model.transform(rows)
    return scored.withColumn("p_on_time", class_probability(cls=0)).withColumn("predicted_delay", F.col("prediction").cast("int"))


def flight_delay_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity importance of each input of the delay forest, by feature name, ranked."""
    raw = flights(spark, folder)
    model = delay_forest(spark, model_rows(raw))
    names = feature_names(raw)
    imp = model.featureImportances.toArray().tolist()
    total = sum(imp) or 1.0
    table = spark.createDataFrame([(n, float(v) / total) for n, v in zip(names, imp)], "feature string, importance double")
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature")))
    return table.withColumn("importance_rank", rank.cast("int"))


def early_stop(valid_loss: list[float], patience: int = 5) -> tuple[int, int]:
    """(best iteration, last iteration) when stopping after ``patience`` iterations without improvement."""
    best, best_i = math.inf, 0
    for i, v in enumerate(valid_loss, start=1):
        if v < best:
            best, best_i = v, i
        elif i - best_i >= patience:
            return best_i, i
    return best_i, len(valid_loss)


def flight_delay_learning_curve(spark: SparkSession, folder: str, iterations: int = 100, patience: int = 5) -> DataFrame:
    """Binary log loss of the first i boosted trees on training and validation rows, with early stopping."""
    rows = model_rows(flights(spark, folder)).filter(F.col("split") == "train")
    valid = rows.filter(F.col("u") < VALID_SHARE).select("features", "label").cache()
    train = rows.filter(F.col("u") >= VALID_SHARE).select("features", "label").cache()
    # Boosting without subsampling is deterministic, so the first k trees of a longer fit equal a
    # k-tree fit: try a short fit first and grow it only while early stopping has not triggered.
    for n_trees in sorted({min(25, iterations), iterations}):
        model = GBTClassifier(featuresCol="features", labelCol="label", maxIter=n_trees, maxDepth=4, seed=0,
                              stepSize=0.1).fit(train)
        # MLlib's boosting loss is twice the logistic log loss of its probability; halve it.
        train_loss = [v / 2 for v in model.evaluateEachIteration(train)]
        valid_loss = [v / 2 for v in model.evaluateEachIteration(valid)]
        best, last = early_stop(valid_loss, patience)
        if last < n_trees:
            break
    train.unpersist()
    valid.unpersist()
    out = [(i, train_loss[i - 1], valid_loss[i - 1], i == best) for i in range(1, last + 1)]
    return spark.createDataFrame(out, "iteration int, train_loss double, valid_loss double, is_best boolean")


def delay_response_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted delay probability for every origin and departure hour, on a fixed mid-June Wednesday
    to the busiest destination."""
    raw = flights(spark, folder)
    model = delay_forest(spark, model_rows(raw))
    top_dest = raw.groupBy("DEST").count().orderBy(F.col("count").desc(), F.col("DEST")).limit(1)
    origins = raw.select("ORIGIN").distinct()
    grid = (attach_totals(origins, top_dest.select("DEST"))
            .select("ORIGIN", "DEST", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("dep_hour")))
    grid = grid.select(F.lit(6).alias("MONTH"), F.lit(15).alias("DAY_OF_MONTH"), F.lit(3).alias("DAY_OF_WEEK"),
                       "ORIGIN", "DEST", (F.col("dep_hour") * 100).alias("CRS_DEP_TIME"))
    # encode the grid with the levels of the training table, so vector positions match
    origin_idx = level_index(raw, "ORIGIN").withColumnRenamed("value", "ORIGIN").withColumnRenamed("idx", "_oi")
    dest_idx = level_index(raw, "DEST").select(F.col("value").alias("DEST"), F.col("idx").alias("_di"),
                                                F.col("_n_levels").alias("_nd"))
    g = grid.join(origin_idx, "ORIGIN").join(dest_idx, "DEST")

    def onehot(idx, n):
        return F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.when(i == idx, 1.0).otherwise(0.0))

    x = F.concat(F.array(F.col("MONTH").cast("double"), F.col("DAY_OF_MONTH").cast("double"),
                         F.col("DAY_OF_WEEK").cast("double"), F.floor(F.col("CRS_DEP_TIME") / 100).cast("double")),
                 onehot(F.col("_oi"), F.col("_n_levels")), onehot(F.col("_di"), F.col("_nd")))
    scored = model.transform(g.withColumn("features", array_to_vector(x)))
    return scored.select("ORIGIN", F.floor(F.col("CRS_DEP_TIME") / 100).cast("int").alias("dep_hour"),
                         class_probability().alias("p_delay"))


def flight_delay_explanation(spark: SparkSession, folder: str) -> DataFrame:
    """How much each of six inputs raised or lowered every test flight's predicted delay probability.

    The inputs' mean absolute contributions are stored, ranked, as ``delay_input_ranking``.
    """
    raw = flights(spark, folder)
    rows = model_rows(raw)
    names = feature_names(raw)
    inputs = {name: [i for i, slot in enumerate(names) if slot == name or slot.startswith(f"{name}_")]
              for name in [*NUMERIC, "ORIGIN", "DEST"]}
    found = explain_forest(delay_forest(spark, rows), rows.filter("split = 'train'"), rows.filter("split = 'test'"), "flight_id", inputs)
    means = found.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    rank = F.row_number().over(Window.orderBy(F.col("mean_abs_contribution").desc(), F.col("feature")))
    publish(means.withColumn("importance_rank", rank), "delay_input_ranking")
    return found.withColumnRenamed("prediction", "delay_probability")
