"""Model operators on MLlib: regression, classification, clustering, factorisation, selection and
explanation. Each returns a fitted model (or a small table) and takes DataFrames with named
feature columns; features are assembled into one vector column inside the returned pipeline.

Re-aimed models say so: kernel SVMs use landmark kernel features, the dense regression network is
replaced by boosted trees, the autoencoder by principal components, spectral clustering by power
iteration clustering on a nearest-neighbour graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, NaiveBayes, OneVsRest, RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, PolynomialExpansion, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from quarry.operators.regression import least_squares


def assemble(features: Sequence[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep")


def _fit(df: DataFrame, features: Sequence[str], estimator) -> PipelineModel:
    return Pipeline(stages=[assemble(features), estimator]).fit(df)


def trend_line(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """One-variable least squares per group: slope, intercept, R squared."""
    from quarry.plans.demand import trend_lines
    if not by:
        df = df.withColumn("_g", F.lit(1))
        return trend_lines(df, F.col(x), y, "_g").drop("_g")
    return trend_lines(df, F.col(x), y, by[0])


def linear_regression(df: DataFrame, features: Sequence[str], label: str) -> dict:
    """Ordinary least squares from the Gram matrix: coefficients, intercept, n, R squared."""
    return least_squares(df, list(features), label)


def ridge_regression(df: DataFrame, features: Sequence[str], label: str, alpha: float) -> dict:
    """Minimises squared error plus alpha times the squared weights (intercept not penalised)."""
    return least_squares(df, list(features), label, alpha)


def polynomial_regression(df: DataFrame, x: str, y: str, degree: int) -> dict:
    """Least squares on powers 1..degree of x."""
    powered = df.select(F.col(y).alias(y), *[F.pow(F.col(x).cast("double"), p).alias(f"{x}^{p}") for p in range(1, degree + 1)])
    return least_squares(powered, [f"{x}^{p}" for p in range(1, degree + 1)], y)


def polynomial_expansion(features: Sequence[str], degree: int) -> Pipeline:
    return Pipeline(stages=[assemble(features, "_raw"), PolynomialExpansion(degree=degree, inputCol="_raw", outputCol="features")])


def logistic_regression(df: DataFrame, features: Sequence[str], label: str, C: float | None = None) -> PipelineModel:
    """Binary logistic regression; ``C`` is the inverse strength of an L2 penalty on the summed loss."""
    n = df.count() if C else 1
    reg = 1.0 / (C * n) if C else 0.0
    return _fit(df, features, LogisticRegression(labelCol=label, regParam=reg, standardization=False, maxIter=200))


def multiclass_logistic(df: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    return _fit(df, features, LogisticRegression(labelCol=label, family="multinomial", maxIter=200))


def decision_tree(df: DataFrame, features: Sequence[str], label: str, depth: int = 5) -> PipelineModel:
    return _fit(df, features, DecisionTreeClassifier(labelCol=label, maxDepth=depth, seed=0))


def random_forest(df: DataFrame, features: Sequence[str], label: str, trees: int = 100) -> PipelineModel:
    return _fit(df, features, RandomForestClassifier(labelCol=label, numTrees=trees, seed=0))


def boosted_trees(df: DataFrame, features: Sequence[str], label: str, iterations: int = 20) -> PipelineModel:
    return _fit(df, features, GBTClassifier(labelCol=label, maxIter=iterations, seed=0))


def naive_bayes(df: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    """Multinomial naive Bayes over non-negative features."""
    return _fit(df, features, NaiveBayes(labelCol=label, modelType="multinomial"))


def linear_svm(df: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    return _fit(df, features, LinearSVC(labelCol=label, maxIter=100))


def mlp_classifier(df: DataFrame, features: Sequence[str], label: str, hidden: Sequence[int], n_classes: int) -> PipelineModel:
    """Dense network with sigmoid hidden units (no dropout or batch norm)."""
    layers = [len(features), *hidden, n_classes]
    return _fit(df, features, MultilayerPerceptronClassifier(labelCol=label, layers=layers, seed=0, maxIter=200))


def nonlinear_regression(df: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    """Price-like targets from many features with boosted trees (stands in for a dense network)."""
    return _fit(df, features, GBTRegressor(labelCol=label, maxIter=50, seed=0))


def kernel_svm(train: DataFrame, features_col: str, label: str, landmarks: DataFrame, gamma: float):
    """RBF-kernel classifier, approximated: kernel values against landmark rows, then linear SVMs
    one class against the rest. Landmarks are a bounded, broadcast sample."""
    from quarry.plans.vectors import kernel_features
    tr = kernel_features(train.withColumnRenamed(features_col, "v"), landmarks.withColumnRenamed(features_col, "v"), gamma)
    return OneVsRest(classifier=LinearSVC(maxIter=50), labelCol=label, parallelism=4).fit(tr)


def reduce_dimensions(df: DataFrame, array_col: str, k: int) -> DataFrame:
    """Low-dimensional codes and reconstruction error (linear, principal components)."""
    from quarry.plans.vectors import pca_codes
    return pca_codes(df.withColumnRenamed(array_col, "v"), k)


def kmeans(df: DataFrame, features: Sequence[str], k: int, seed: int = 0):
    return _fit(df, features, KMeans(k=k, seed=seed))


def cluster_summary(df: DataFrame, array_col: str, cluster: str) -> DataFrame:
    """Size, centre and within-cluster sum of squares per cluster."""
    from quarry.plans.vectors import group_clusters
    return group_clusters(df.withColumnRenamed(array_col, "v"), [cluster])


def spectral_clusters(df: DataFrame, array_col: str, k: int = 2) -> DataFrame:
    from quarry.plans.vectors import graph_clusters
    return graph_clusters(df.withColumnRenamed(array_col, "v"), k)


def als_recommend(ratings: DataFrame, user: str, item: str, rating: str, k: int = 10):
    model = ALS(rank=10, maxIter=5, regParam=0.01, userCol=user, itemCol=item, ratingCol=rating,
                coldStartStrategy="drop", seed=0).fit(ratings)
    return model, model.recommendForAllUsers(k)


# ---------------------------------------------------------------------------------------------
# Features


def one_hot(df: DataFrame, cols: Sequence[str], drop_last: bool = True) -> DataFrame:
    """Indicator vectors per column (features drop the last level; labels keep all)."""
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in cols]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in cols], outputCols=[f"{c}_vec" for c in cols], dropLast=drop_last)
    return Pipeline(stages=[*idx, enc]).fit(df).transform(df)


def standard_scaler(features: Sequence[str], center: bool = False) -> Pipeline:
    """Divide by the sample deviation; does not centre unless asked."""
    return Pipeline(stages=[assemble(features, "_raw"), StandardScaler(inputCol="_raw", outputCol="features",
                                                                        withMean=center, withStd=True)])


def feature_pipeline(df: DataFrame, categorical: Sequence[str] | None = None, numeric: Sequence[str] | None = None) -> Pipeline:
    """Index, encode and assemble as one fitted object; stages are chosen from the schema if no
    columns are given."""
    if categorical is None:
        categorical = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if numeric is None:
        numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical])
    stages = [*idx, enc] if categorical else []
    return Pipeline(stages=[*stages, assemble([*numeric, *[f"{c}_vec" for c in categorical]])])


# ---------------------------------------------------------------------------------------------
# Evaluation, selection and explanation


def regression_metrics(df: DataFrame, y: str, yhat: str, by: Sequence[str] = ()) -> DataFrame:
    """MAE, MSE, RMSE, R squared and explained variance 1 - var(error) / var(y)."""
    e = F.col(y) - F.col(yhat)
    out = df.groupBy(*by).agg(F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"), F.var_pop(y).alias("_vy"),
                              F.var_pop(e).alias("_ve"))
    return out.select(*by, "mae", "mse", F.sqrt("mse").alias("rmse"),
                      (1 - F.try_divide(F.col("mse"), F.col("_vy"))).alias("r2"),
                      (1 - F.try_divide(F.col("_ve"), F.col("_vy"))).alias("explained_variance"))


def wape(df: DataFrame, y: str, yhat: str) -> DataFrame:
    """sum |error| / sum y, and 1 minus that as accuracy."""
    out = df.agg(F.try_divide(F.sum(F.abs(F.col(y) - F.col(yhat))), F.sum(y)).alias("wape"))
    return out.withColumn("accuracy", 1 - F.col("wape"))


def grid_search(train: DataFrame, valid: DataFrame, make_model, grid: dict[str, Sequence], metric) -> DataFrame:
    """One metric row per setting on a fixed split, and the best flagged (lowest metric)."""
    import itertools
    spark = train.sparkSession
    rows = []
    for values in itertools.product(*grid.values()):
        params = dict(zip(grid, values))
        model = make_model(**params).fit(train)
        rows.append((str(params), float(metric(model.transform(valid)))))
    best = min(rows, key=lambda r: r[1])[0]
    return spark.createDataFrame([(p, m, p == best) for p, m in rows], "setting string, metric double, is_best boolean")


def compare_models(df: DataFrame, candidates: dict, label: str, fold_col: str, folds: int = 5) -> DataFrame:
    """Leaderboard of model families by k-fold RMSE over one feature table (with a fold column)."""
    spark = df.sparkSession
    ev = RegressionEvaluator(labelCol=label, metricName="rmse")
    rows = []
    for name, est in candidates.items():
        cv = CrossValidator(estimator=est, estimatorParamMaps=ParamGridBuilder().build(), evaluator=ev,
                            foldCol=fold_col, numFolds=folds, parallelism=folds).fit(df)
        rows.append((name, float(cv.avgMetrics[0])))
    return spark.createDataFrame(rows, "model string, cv_rmse double").orderBy("cv_rmse")


def tree_importance(model, names: Sequence[str]) -> DataFrame:
    """Impurity importance by feature name, normalised to sum to 1."""
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    imp = model.featureImportances.toArray().tolist()
    total = sum(imp) or 1.0
    return spark.createDataFrame([(n, v / total) for n, v in zip(names, imp)], "feature string, importance double")


def explain_local(df: DataFrame, key: str, features: Sequence[str], weights: Sequence[float],
                  means: Sequence[float]) -> DataFrame:
    """Signed contributions w_j (x_j - m_j) of a linear model per row and feature."""
    long = df.select(key, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), (F.lit(float(w)) * (F.col(f) - F.lit(float(m)))).alias("contribution"))
        for f, w, m in zip(features, weights, means)])).alias("c"))
    return long.select(key, "c.feature", "c.contribution")


def explain_global(contributions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean absolute contribution per feature (and group), ranked."""
    return (contributions.groupBy(*by, "feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
            .orderBy(F.col("mean_abs_contribution").desc(), "feature"))


def response_surface(model, grid: DataFrame) -> DataFrame:
    """Predictions of a fitted model over a grid of inputs."""
    return model.transform(grid)


def learning_curve(train_loss: Sequence[float], valid_loss: Sequence[float], patience: int = 5) -> tuple[int, int]:
    """(best iteration, stopping iteration) for early stopping with ``patience``."""
    from quarry.plans.flight_models import early_stop
    return early_stop(list(valid_loss), patience)


def vector_column(df: DataFrame, array_col: str, out: str = "features") -> DataFrame:
    return df.withColumn(out, array_to_vector(array_col))


def array_column(df: DataFrame, vector_col: str, out: str) -> DataFrame:
    return df.withColumn(out, vector_to_array(vector_col))
