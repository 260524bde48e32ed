"""Spam (toxic-label) filter: white-space tokens, stop words removed, term frequency times inverse
document frequency, plus text length, into a multinomial naive Bayes model.

The vocabulary-free hashing and the IDF weights are fitted on training documents only; the whole
chain is one pipeline, saved and registered as one model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StopWordsRemover, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_unit
from quarry.functions.text import WHITESPACE_RUN
from quarry.operators.evaluation import binary_summary, metric_table
from quarry.operators import metrics as _metrics
from quarry.plans import registry
from quarry.plans.text import labelled_documents

MODEL_NAME = "spam_filter"
HASH_FEATURES = 1 << 18
# Most hash buckets are empty. A whole count for each would outweigh the words that a small class has.
SMOOTHING = 0.01


def spam_pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="tokens", pattern=WHITESPACE_RUN, toLowercase=True, minTokenLength=1),
        StopWordsRemover(inputCol="tokens", outputCol="filtered"),
        HashingTF(inputCol="filtered", outputCol="tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="tf", outputCol="tfidf"),
        VectorAssembler(inputCols=["tfidf", "length"], outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=SMOOTHING),
    ])


def weighted_f1(scored: DataFrame) -> float | None:
    pairs = scored.select(F.col("label").cast("int").alias("y"), F.col("prediction").cast("int").alias("yhat"),
                          F.lit("all").alias("_g"))
    rows = {r.row_label: r for r in _metrics.classification_report(pairs, ["_g"]).collect()}
    return rows["weighted avg"].f1 if "weighted avg" in rows else None


def spam_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Train the text classifier of the toxic label and evaluate it on the held-out 30% of documents.

    Length counts on a log scale: naive Bayes takes features as counts, and hundreds of characters would outweigh all words.
    """
    docs = labelled_documents(spark, folder).select(
        "doc_id", F.coalesce(F.col("text"), F.lit("")).alias("_text"), F.log1p(F.length(F.coalesce(F.col("text"), F.lit("")))).alias("length"),
        F.col("toxic").cast("double").alias("label"), seeded_unit("doc_id", 0).alias("u"))
    train = docs.filter(F.col("u") >= 0.3).cache()
    test = docs.filter(F.col("u") < 0.3)
    model = spam_pipeline().fit(train)
    scored = model.transform(test).cache()
    s = binary_summary(scored)
    values = {"accuracy": s["accuracy"], "weighted_f1": weighted_f1(scored), "auc": s["auc"],
              "n_train": train.count(), "n_test": test.count()}
    version, _ = registry.register_model(spark, model, MODEL_NAME)
    registry.log_run(spark, "spam-filter", MODEL_NAME, {"features": HASH_FEATURES}, {"AUC": s["auc"]}, model_version=version)
    train.unpersist()
    scored.unpersist()
    return metric_table(spark, values)
