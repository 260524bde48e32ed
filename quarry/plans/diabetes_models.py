"""The diabetes classifier: training, regularisation search, explanation and batch scoring.

Training is an MLlib pipeline (assembler + logistic regression). A regularisation rate r (inverse
strength C = 1 / r) on a summed loss equals MLlib's ``regParam = r / n`` on its mean loss without
standardisation. Fitted pipelines are saved and versioned through
``registry``; each training logs a run. Batch scoring parses one-record request payloads with
Column expressions, rejects bad ones with a reason, and refuses to write when rejects exceed the
error threshold (10 bad files per 100).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.evaluation import binary_summary, class_probability, metric_table
from quarry.plans import registry
from quarry.plans.diabetes import FEATURES, LABEL, split_visits, visits
from quarry.session import publish
from quarry.sources import read_table

MODEL_NAME = "diabetes_model"
EXPERIMENT = "diabetes-training"
REG_RATE = 0.01
REG_GRID = [0.001, 0.005, 0.01, 0.05, 0.1, 1.0]
ERROR_SHARE = 0.10


class TooManyRejects(RuntimeError):
    """Raised when a scoring run has more bad payloads than its threshold allows."""


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Visits with a label and all eight features, with their seeded split (30% test)."""
    v = visits(spark, folder)
    cond = F.col(LABEL).isNotNull()
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    v = v.filter(cond).select("visit_id", *[F.col(f).cast("double").alias(f) for f in FEATURES],
                              F.col(LABEL).cast("double").alias("label"))
    return split_visits(v)


def classifier(reg_rate: float, n_train: int) -> Pipeline:
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_rate / max(n_train, 1),
                            standardization=False, maxIter=200, tol=1e-9)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), lr])


def train(spark: SparkSession, folder: str, reg_rate: float = REG_RATE):
    data = labelled(spark, folder)
    train_rows = data.filter(F.col("split") == "train").cache()
    test_rows = data.filter(F.col("split") == "test")
    n_train = train_rows.count()
    model = classifier(reg_rate, n_train).fit(train_rows)
    return model, train_rows, test_rows, n_train


def diabetes_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train on labelled visits, evaluate on the held-out 30%, save, register and log the run."""
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    model, train_rows, test_rows, n_train = train(spark, folder)
    scored = model.transform(test_rows)
    s = binary_summary(scored)
    values = {"accuracy": s["accuracy"], "auc": s["auc"], "n_train": n_train, "n_test": test_rows.count()}
    version, _ = registry.register_model(spark, model, MODEL_NAME)
    registry.log_run(spark, EXPERIMENT, MODEL_NAME, {"regularization": REG_RATE, "solver": "lbfgs"},
                     {"AUC": s["auc"], "Accuracy": s["accuracy"]}, model_version=version, started=started)
    train_rows.unpersist()
    return metric_table(spark, values)


def hyperparameter_search(spark: SparkSession, folder: str) -> DataFrame:
    """AUC on held-out visits for each regularisation rate; the best model is registered."""
    data = labelled(spark, folder)
    train_rows = data.filter(F.col("split") == "train").cache()
    test_rows = data.filter(F.col("split") == "test").cache()
    n_train = train_rows.count()
    results, models = [], {}
    for rate in REG_GRID:
        model = classifier(rate, n_train).fit(train_rows)
        auc = binary_summary(model.transform(test_rows))["auc"]
        registry.log_run(spark, "diabetes-tuning", MODEL_NAME, {"regularization": rate}, {"AUC": auc})
        results.append((rate, auc))
        models[rate] = model
    best = sorted(results, key=lambda r: (-(r[1] if r[1] is not None else float("-inf")), r[0]))[0][0]
    version, _ = registry.register_model(spark, models[best], MODEL_NAME + "_tuned")
    registry.log_run(spark, "diabetes-tuning", MODEL_NAME + "_tuned", {"regularization": best}, {"AUC": dict(results)[best]}, version)
    train_rows.unpersist()
    test_rows.unpersist()
    return spark.createDataFrame([(r, a, r == best) for r, a in results], "reg_rate double, auc double, is_best boolean")


def visit_contributions(model: PipelineModel, rows: DataFrame, means: dict) -> DataFrame:
    """(visit_id, feature, contribution) with contribution w_j (x_ij - m_j) on the log-odds scale."""
    lr = model.stages[-1]
    weights = dict(zip(FEATURES, lr.coefficients.toArray().tolist()))
    long = rows.select("visit_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), (F.lit(weights[f]) * (F.col(f) - F.lit(means[f]))).alias("contribution"))
        for f in FEATURES])).alias("c"))
    return long.select("visit_id", "c.feature", "c.contribution")


def base_value(model: PipelineModel, means: dict) -> float:
    lr = model.stages[-1]
    return float(lr.intercept + sum(w * means[f] for f, w in zip(FEATURES, lr.coefficients.toArray())))


def model_explanation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute and mean signed contribution per feature over held-out visits, ranked."""
    model, train_rows, test_rows, _ = train(spark, folder)
    means_row = train_rows.agg(*[F.avg(f).alias(f) for f in FEATURES]).first()
    means = {f: float(means_row[f]) for f in FEATURES}
    contrib = publish(visit_contributions(model, test_rows, means), "visit_contributions")
    per = contrib.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
                                         F.avg("contribution").alias("mean_contribution"))
    rank = F.row_number().over(Window.orderBy(F.col("mean_abs_contribution").desc(), F.col("feature")))
    return per.withColumn("importance_rank", rank.cast("int"))


# ---------------------------------------------------------------------------------------------
# Batch scoring

NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def parse_payloads(requests: DataFrame) -> DataFrame:
    """Adds the eight features as doubles and ``reason`` (null when the payload is valid)."""
    text = F.regexp_replace(F.coalesce(F.col("payload"), F.lit("")), r"^\s+|\s+$", "")
    fields = F.split(text, ",", -1)
    bad_field = F.exists(fields, lambda v: ~v.rlike(NUMBER) | (F.abs(v.try_cast("double")) == float("inf")))
    reason = (F.when(text == "", F.lit("empty payload"))
              .when(F.size(fields) != len(FEATURES), F.lit("wrong field count"))
              .when(bad_field, F.lit("not a number")))
    out = requests.withColumn("_fields", fields).withColumn("reason", reason)
    return out.withColumns({f: F.when(F.col("reason").isNull(), F.element_at("_fields", i + 1).cast("double"))
                            for i, f in enumerate(FEATURES)}).drop("_fields")


def score_requests(model: PipelineModel, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scored valid requests, rejects with reason)."""
    parsed = parse_payloads(requests.dropDuplicates(["request_id"]))
    valid = parsed.filter(F.col("reason").isNull())
    scored = model.transform(valid.select("request_id", "file_name", *FEATURES))
    out = scored.select("request_id", "file_name", *FEATURES,
                        F.col("prediction").cast("int").alias("predicted_class"),
                        class_probability().alias("probability"))
    out = out.withColumn("line", F.concat(F.col("file_name"), F.lit(": "), F.col("predicted_class").cast("string")))
    return out, parsed.filter(F.col("reason").isNotNull()).select("request_id", "reason")


def check_rejects(requests: DataFrame, rejects: DataFrame, share: float = ERROR_SHARE) -> None:
    total = requests.select("request_id").distinct().count()
    bad = rejects.count()
    if total and bad > share * total:
        raise TooManyRejects(f"{bad} of {total} requests rejected (limit {share:.0%})")


def run_batch_scoring(model: PipelineModel, requests: DataFrame, share: float = ERROR_SHARE) -> DataFrame:
    """Score all requests; too many rejects stop the job before it stores anything.

    Stores ``scoring_rejects`` and ``scored_requests``, whose column ``line`` holds the result lines.
    """
    scored, rejects = score_requests(model, requests)
    check_rejects(requests, rejects, share)
    publish(rejects, "scoring_rejects")
    return publish(scored, "scored_requests")


def scoring_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The latest registered diabetes model; trained and registered first when there is none."""
    path = registry.latest_model_path(spark, MODEL_NAME)
    if path is None:
        diabetes_model_training(spark, folder).collect()
        path = registry.latest_model_path(spark, MODEL_NAME)
    return PipelineModel.load(path)


def diabetes_batch_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score every one-record request with the registered model ('file: prediction' lines)."""
    return run_batch_scoring(scoring_model(spark, folder), read_table(spark, folder, "service_requests"))
