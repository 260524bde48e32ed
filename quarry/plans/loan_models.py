"""Loan repayment classifier on the prepared loans.

Categorical columns are indexed alphabetically and one-hot encoded with the first level dropped;
numbers are min-max scaled with ranges learnt on the training rows; a small dense network
(MLlib's multilayer perceptron, sigmoid hidden units) predicts repayment. Encoding and network
are one fitted pipeline, saved and registered together, so a new application is scored by
loading one model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import Imputer, MinMaxScaler, OneHotEncoder, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.functions.hashing import seeded_unit
from quarry.operators.evaluation import binary_summary, class_probability, metric_table
from quarry.plans import registry
from quarry.plans.loans import loan_features, loans, mortgage_means, prepare_loans

MODEL_NAME = "loan_default_classifier"
APPLICATION_MODEL = "loan_application_scoring"
FIRST_APPLICATION_YEAR = 2016
HIDDEN = 16
MODEL_FAMILY = "logistic"
#: Folder inside the saved model that holds the mortgage means of the loans it was trained on.
MEANS = "mortgage_means"


def model_input(features: DataFrame) -> DataFrame:
    """Loan features with every number as a double, as the encoder takes them."""
    return features.withColumns({f.name: F.col(f.name).cast("double") for f in features.schema.fields
                                 if f.name not in ("loan_id", "loan_repaid") and not isinstance(f.dataType, StringType)})


def fit_encoder(train: DataFrame) -> PipelineModel:
    """The fitted encoding of ``train`` into ``features``.

    A column of n levels gives n - 1 indicators: the alphabetically first level has none. Missing levels
    and levels not seen in training have none either.
    """
    cats = [f.name for f in train.schema.fields if isinstance(f.dataType, StringType)]
    nums = [f.name for f in train.schema.fields
            if f.name not in cats and f.name not in ("loan_id", "loan_repaid", "label", "u", "split")]
    levels = StringIndexer(inputCols=cats, outputCols=[f"{c}_idx" for c in cats], stringOrderType="alphabetAsc",
                           handleInvalid="keep").fit(train)
    # dropLast drops the slot of unseen levels, the slicers drop the first level's
    stages = [levels, OneHotEncoder(inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_all" for c in cats], dropLast=True)]
    held = [(c, len(found)) for c, found in zip(cats, levels.labelsArray) if len(found) > 1]
    stages += [VectorSlicer(inputCol=f"{c}_all", outputCol=f"{c}_vec", indices=list(range(1, n))) for c, n in held]
    # numbers still missing after preparation (a mortgage count without a group mean) take the training mean
    stages.append(Imputer(inputCols=nums, outputCols=[f"{c}_f" for c in nums], strategy="mean"))
    stages.append(VectorAssembler(inputCols=[f"{c}_f" for c in nums], outputCol="_nums"))
    stages.append(MinMaxScaler(inputCol="_nums", outputCol="_nums_scaled"))
    stages.append(VectorAssembler(inputCols=["_nums_scaled"] + [f"{c}_vec" for c, _ in held], outputCol="features"))
    return Pipeline(stages=stages).fit(train)


def classifier_stage(n_in: int):
    if MODEL_FAMILY == "network":
        return MultilayerPerceptronClassifier(featuresCol="features", labelCol="label", layers=[n_in, HIDDEN, 2],
                                              maxIter=100, seed=0, blockSize=128)
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=200)


def save_classifier(spark: SparkSession, model: PipelineModel, raw: DataFrame, name: str, scores: dict) -> str:
    """Register encoding and model as one, with the mortgage means of the loans they were made from; returns the path."""
    version, path = registry.register_model(spark, model, name)
    mortgage_means(raw).write.mode("overwrite").parquet(f"{path}/{MEANS}")
    registry.log_run(spark, "loan-default", name, {"hidden": HIDDEN}, scores, model_version=version)
    return path


def loan_default_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the prepared loans and evaluate on a held-out 20% (class 0 is charged off)."""
    raw = loans(spark, folder)
    prepared = model_input(prepare_loans(raw)).withColumn("u", seeded_unit("loan_id", 0))
    prepared = prepared.withColumn("split", F.when(F.col("u") < 0.2, "test").otherwise("train")).withColumn(
        "label", F.col("loan_repaid").cast("double"))
    train = prepared.filter(F.col("split") == "train").cache()
    test = prepared.filter(F.col("split") == "test")
    encoder = fit_encoder(train.drop("split"))
    n_in = len(encoder.transform(train.limit(1)).first()["features"])
    net = classifier_stage(n_in)
    model = Pipeline(stages=[encoder, net]).fit(train)
    s0 = binary_summary(model.transform(test), positive=0)
    values = {"accuracy": s0["accuracy"], "auc": s0["auc"], "precision": s0["precision"], "recall": s0["recall"],
              "n_train": train.count(), "n_test": test.count()}
    save_classifier(spark, model, raw, MODEL_NAME, {"AUC": s0["auc"]})
    train.unpersist()
    return metric_table(spark, values)


def score_applications(model_path: str, applications: DataFrame) -> DataFrame:
    """Repayment probability ``p_repaid`` of every new application (raw loan rows) with a saved model.

    The outcome may be unknown and any field missing; gaps are filled with what the model was trained on.
    """
    means = applications.sparkSession.read.parquet(f"{model_path}/{MEANS}")
    features = model_input(loan_features(applications, means))
    return PipelineModel.load(model_path).transform(features).withColumn("p_repaid", class_probability())


def train_on_past_loans(spark: SparkSession, past: DataFrame) -> str:
    """Fit the repayment model on all of ``past`` (raw loan rows) and save it; returns its path."""
    train = model_input(prepare_loans(past)).withColumn("label", F.col("loan_repaid").cast("double")).cache()
    encoder = fit_encoder(train)
    n_in = len(encoder.transform(train.limit(1)).first()["features"])
    model = Pipeline(stages=[encoder, classifier_stage(n_in)]).fit(train)
    train.unpersist()
    return save_classifier(spark, model, past, APPLICATION_MODEL, {})


def loan_application_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Repayment probability of applications from 2016 on, by a model that knows earlier loans only."""
    year = F.regexp_extract(F.trim("issue_d"), r"(\d{4})$", 1).try_cast("int")
    raw = loans(spark, folder)
    path = train_on_past_loans(spark, raw.filter(year < FIRST_APPLICATION_YEAR))
    applications = raw.filter(year >= FIRST_APPLICATION_YEAR).withColumn("loan_status", F.lit(None).cast("string"))
    return score_applications(path, applications).select(
        "loan_id", F.col("p_repaid").alias("repay_probability"), (F.col("p_repaid") > 0.5).cast("int").alias("prediction"))
