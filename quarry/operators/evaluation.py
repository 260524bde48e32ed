"""Held-out evaluation of fitted models, reduced to small metric tables.

Metrics are computed by Spark aggregates over the scored rows; only the handful of resulting
numbers reach the driver, where they become a ``(metric, value)`` table and a logged run.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import metrics


def metric_table(spark: SparkSession, values: dict) -> DataFrame:
    return spark.createDataFrame([(k, None if v is None else float(v)) for k, v in values.items()],
                                 "metric string, value double")


def class_probability(col: str = "probability", cls: int = 1) -> Column:
    return vector_to_array(F.col(col))[cls]


def binary_summary(scored: DataFrame, label: str = "label", score: Column | None = None,
                   prediction: str = "prediction", positive: int = 1) -> dict:
    """Accuracy, rank AUC of the class-1 score, and precision and recall of ``positive``."""
    score = class_probability() if score is None else score
    pairs = scored.select(F.col(label).cast("int").alias("y"), F.col(prediction).cast("int").alias("yhat"),
                          score.alias("score"), F.lit("all").alias("_g"))
    row = pairs.agg(
        F.avg((F.col("y") == F.col("yhat")).cast("double")).alias("accuracy"),
        F.count_if((F.col("yhat") == positive) & (F.col("y") == positive)).alias("tp"),
        F.count_if(F.col("yhat") == positive).alias("pp"),
        F.count_if(F.col("y") == positive).alias("ap")).first()
    auc = metrics.roc_auc(pairs, ["_g"]).first()
    return {"accuracy": row["accuracy"],
            "auc": auc["auc"] if auc else None,
            "precision": (row["tp"] / row["pp"]) if row["pp"] else 0.0,
            "recall": (row["tp"] / row["ap"]) if row["ap"] else 0.0}


def multiclass_summary(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> dict:
    """Accuracy and the unweighted mean F1 over the classes seen in truth or prediction."""
    cells = (scored.groupBy(F.col(label).cast("int").alias("y"), F.col(prediction).cast("int").alias("p"))
             .agg(F.count(F.lit(1)).alias("n")).collect())
    classes = sorted({r.y for r in cells} | {r.p for r in cells})
    total = sum(r.n for r in cells)
    f1s = []
    for c in classes:
        tp = sum(r.n for r in cells if r.y == c and r.p == c)
        pp = sum(r.n for r in cells if r.p == c)
        ap = sum(r.n for r in cells if r.y == c)
        prec, rec = (tp / pp if pp else 0.0), (tp / ap if ap else 0.0)
        f1s.append(2 * prec * rec / (prec + rec) if prec + rec else 0.0)
    return {"accuracy": sum(r.n for r in cells if r.y == r.p) / total if total else None,
            "macro_f1": sum(f1s) / len(f1s) if f1s else None}
