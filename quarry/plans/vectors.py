"""Embedding vectors: group statistics, k-means sweeps, principal components, classifiers and
nearest-neighbour graph clustering.

Vectors are arrays of 64 doubles; rows with a missing or malformed vector are left out. Element-
wise means are summed within each partition first, so no group is gathered in one task. k-means
starts from MLlib's k-means|| centres and is refined by exact Lloyd steps in Spark (one pass a step
for all k, which sums each partition's clusters) until assignments stop changing, which gives a
true fixed point. The kernel classifier uses a bounded set of landmark rows; the graph clustering
finds neighbours in the leaves of random-projection trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression, OneVsRest
from pyspark.ml.clustering import KMeans, PowerIterationClustering
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_unit
from quarry.operators.evaluation import metric_table, multiclass_summary
from quarry.operators.ranking import top_k_per_group
from quarry.operators.stats import attach_totals
from quarry.plans import registry
from quarry.session import materialize, publish
from quarry.sources import read_table

DIM = 64
TEST_SHARE = 0.2
LANDMARKS = 128


def vectors(spark: SparkSession, folder: str) -> DataFrame:
    """(vec_id, v array<double>, label) for well-formed vectors."""
    e = read_table(spark, folder, "embeddings")
    v = F.transform("embedding", lambda x: x.cast("double"))
    ok = F.col("embedding").isNotNull() & (F.size("embedding") == DIM) & ~F.exists("embedding", lambda x: x.isNull())
    return e.filter(ok).select("vec_id", v.alias("v"), "label")


def as_vector(col: str = "v") -> Column:
    """The array as an MLlib vector. Null-safe: the optimizer may evaluate the conversion before the
    filter that removes malformed rows, and those rows never reach a result."""
    return array_to_vector(F.coalesce(F.col(col), F.array_repeat(F.lit(0.0), DIM)))


def squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x)


def elementwise_mean(df: DataFrame, by: list[str], col: str = "v") -> DataFrame:
    """Per group: size and the element-wise mean array."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("size"), vector_to_array(Summarizer.mean(as_vector(col))).alias("centre"))


def group_clusters(df: DataFrame, by: list[str]) -> DataFrame:
    """Size, centre and within-group sum of squared distances to the centre."""
    centres = elementwise_mean(df, by)
    wss = df.join(centres.select(*by, "centre"), by).groupBy(*by).agg(
        F.sum(squared_distance(F.col("v"), F.col("centre"))).alias("wss"))
    return centres.join(wss, by)


def embedding_label_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Per label: size, centroid and within-label sum of squares."""
    v = vectors(spark, folder).filter(F.col("label").isNotNull())
    return group_clusters(v, ["label"]).select("label", F.col("size").cast("long"), "centre", "wss")


# ---------------------------------------------------------------------------------------------
# k-means


def assign(df: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Adds ``cluster``: the nearest centre, ties to the lower index."""
    table = np.array(centres, float)
    cluster = F.pandas_udf(lambda v: pd.Series(_nearest(np.stack(v), table)), "int")
    return df.withColumn("cluster", cluster("v"))


def farthest(assigned: DataFrame, centres: list[list[float]], n: int) -> list[list[float]]:
    """Up to ``n`` different vectors that lie farthest from their centres; none that equals its centre within 1e-6."""
    own = F.get(F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres]), F.col("cluster"))
    away = assigned.select("v", squared_distance(F.col("v"), own).alias("d"))
    norm = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    rows = away.filter(F.col("d") > 1e-12 * norm).groupBy("v").agg(F.max("d").alias("d")).orderBy(F.desc("d"), "v").limit(n)
    return [list(r.v) for r in rows.collect()]


def _nearest(v: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Per row of ``v`` the nearest centre, ties to the lower index."""
    size, own = (centres ** 2).sum(axis=1), (v ** 2).sum(axis=1)
    away = size - 2 * v @ centres.T
    near = away.argmin(axis=1)
    # Where rounding could decide between two centres, the differences themselves are squared.
    margin = 1e-12 * (own + size.max())
    close = np.flatnonzero((away <= (away.min(axis=1) + margin)[:, None]).sum(axis=1) > 1)
    near[close] = np.stack([((v[close] - c) ** 2).sum(axis=1) for c in centres], axis=1).argmin(axis=1)
    return near


def _cluster_means(df: DataFrame, centres: dict[int, np.ndarray], before: dict[int, np.ndarray]) -> tuple[dict[int, list[list[float]]], dict[int, int]]:
    """In one pass for all sets of centres: the means of their non-empty clusters, and how many vectors had another cluster with ``before``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts, moved = {k: np.zeros(c.shape) for k, c in centres.items()}, {k: np.zeros(len(c)) for k, c in centres.items()}, dict.fromkeys(centres, 0)
        for batch in batches:
            if batch.num_rows:
                v = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
                for k, c in centres.items():
                    near = _nearest(v, c)
                    member = near == np.arange(len(c))[:, None]
                    sums[k] += member.astype(float) @ v
                    counts[k] += member.sum(axis=1)
                    moved[k] += int((near != _nearest(v, before[k])).sum()) if k in before else 0
        rows = [{"k": k, "cluster": j, "n": counts[k][j], "moved": moved[k] if j == 0 else 0, "total": sums[k][j]} for k in centres for j in range(len(sums[k]))]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("k", pa.int32()), ("cluster", pa.int32()), ("n", pa.float64()), ("moved", pa.int64()), ("total", pa.list_(pa.float64()))]))

    parts = df.select("v").mapInArrow(add, "k int, cluster int, n double, moved long, total array<double>")
    found = parts.groupBy("k", "cluster").agg(F.sum("n").alias("n"), F.sum("moved").alias("moved"),
                                              Summarizer.sum(array_to_vector("total")).alias("total")).collect()
    means, moves = {k: [] for k in centres}, dict.fromkeys(centres, 0)
    for r in sorted(found, key=lambda r: (r.k, r.cluster)):
        moves[r.k] += r.moved
        if r.n:
            means[r.k].append((r.total.toArray() / r.n).tolist())
    return means, moves


def fixed_points(df: DataFrame, starts: dict[int, list[list[float]]]) -> dict[int, list[list[float]]]:
    """Exact Lloyd steps from each k's starting centres until no vector changes its cluster; returns the centres by k.

    A step is one pass over ``df`` for all k that still change. Every step lowers the sums of squares, so the steps end.
    Clusters that are empty or missing from k begin anew at the vectors farthest from their centres;
    there are fewer than k only if there are fewer different vectors.
    """
    centres, before, done = {k: np.array(c, float) for k, c in starts.items()}, {}, {}
    while centres:
        means, moved = _cluster_means(df, centres, before)
        for k, new in means.items():
            old = centres[k]
            if k in before and not moved[k] and len(new) == len(old):
                done[k] = old.tolist()
                del centres[k], before[k]
                continue
            if len(new) < k:
                new = new + farthest(assign(df, old.tolist()), old.tolist(), k - len(new))
            before.pop(k, None)
            if len(new) == len(old) and np.allclose(new, old, rtol=1e-6, atol=1e-9):
                before[k] = old
            centres[k] = np.array(new, float)
    return done


def lloyd(df: DataFrame, centres: list[list[float]], k: int | None = None) -> tuple[list[list[float]], DataFrame]:
    """The fixed point that Lloyd steps reach from ``centres``: final centres and assigned rows."""
    k = k or len(centres)
    final = fixed_points(df, {k: centres})[k]
    return final, assign(df, final)


def kmeans_sweep(df: DataFrame, ks: range = range(2, 10), seed: int = 0) -> DataFrame:
    spark = df.sparkSession
    data = df.select("vec_id", "v", as_vector("v").alias("features")).cache()
    # MLlib chooses the starts; its further steps would be the same ones, but one k at a time.
    starts = {k: [c.tolist() for c in KMeans(k=k, seed=seed, featuresCol="features", maxIter=1).fit(data).clusterCenters()] for k in ks}
    rows = []
    for k, centres in sorted(fixed_points(data, starts).items()):
        for r in group_clusters(assign(data, centres), ["cluster"]).collect():
            rows.append((k, int(r.cluster), int(r.size), [float(x) for x in r.centre], float(r.wss)))
    data.unpersist()
    return spark.createDataFrame(rows, "k int, cluster int, size bigint, centre array<double>, wss double")


def vector_kmeans_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """k-means for every k from 2 to 9 with cluster sizes, centres and within-cluster sums of squares."""
    return kmeans_sweep(vectors(spark, folder))


# ---------------------------------------------------------------------------------------------
# Principal components


def pca_codes(df: DataFrame, k: int = 2) -> DataFrame:
    """Min-max scale each dimension (constant ones to 0), centre, project on the top-k components."""
    whole = df.agg(Summarizer.metrics("min", "max", "mean").summary(as_vector()).alias("s")).first().s
    width = whole.max.toArray() - whole.min.toArray()
    scale = np.divide(1.0, width, out=np.zeros_like(width), where=width > 0)
    means, scales = (F.array(*[F.lit(float(x)) for x in a]) for a in (whole.mean.toArray(), scale))
    # The mean of scaled values is the scaled mean, so one pass over the vectors gives both.
    centred = F.zip_with(F.zip_with("v", means, lambda x, m: x - m), scales, lambda x, w: x * w)
    rows = df.select("vec_id", centred.alias("c"))
    model = PCA(k=k, inputCol="features", outputCol="_pc").fit(rows.select(as_vector("c").alias("features")))
    comps = np.array(model.pc.toArray(), dtype=float)  # DIM x k
    for j in range(k):
        col = comps[:, j]
        if col[np.argmax(np.abs(col))] < 0:
            comps[:, j] = -col
    basis = [F.array(*[F.lit(float(x)) for x in comps[:, j]]) for j in range(k)]

    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)

    code = F.array(*[dot(F.col("c"), b) for b in basis])
    out = rows.withColumn("code", code)
    recon = F.transform(F.sequence(F.lit(0), F.lit(DIM - 1)), lambda i: sum(
        (F.element_at("code", j + 1) * F.element_at(basis[j], i + 1) for j in range(k)), F.lit(0.0)))
    return out.select("vec_id", "code", squared_distance(F.col("c"), recon).alias("recon_error"))


def vector_pca_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Two-dimensional principal-component codes of the vectors with reconstruction errors."""
    return pca_codes(vectors(spark, folder))


# ---------------------------------------------------------------------------------------------
# Classifiers


DIGITS = ["zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"]


def split_vectors(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    v = df.filter(F.col("label").isNotNull()).withColumn("u", seeded_unit("vec_id", 0)).withColumn(
        "label", F.col("label").cast("double"))
    return v.filter(F.col("u") >= TEST_SHARE), v.filter(F.col("u") < TEST_SHARE)


def named_predictions(scored: DataFrame, names: list[str]) -> DataFrame:
    """The name of the winning class of each row, beside its probability; ``names`` are in class order."""
    name = F.get(F.array(*[F.lit(n) for n in names]), F.col("prediction").cast("int"))
    return scored.withColumn("class_name", name).withColumn("confidence", F.array_max(vector_to_array("probability")))


def digit_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-class multinomial logistic regression over the vectors, evaluated on held-out rows.

    The model is registered; the held-out vectors' classes are stored by name as ``digit_classes``.
    """
    train, test = split_vectors(vectors(spark, folder))
    train = train.withColumn("features", as_vector("v")).cache()
    model = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", maxIter=200,
                               regParam=1e-3).fit(train)
    scored = named_predictions(model.transform(test.withColumn("features", as_vector("v"))), DIGITS)
    scored = publish(scored.select("vec_id", "label", "prediction", "class_name", "confidence"), "digit_classes")
    s = multiclass_summary(scored)
    version, _ = registry.register_model(spark, model, "digit_classifier")
    registry.log_run(spark, "digits", "digit_classifier", {}, {"accuracy": s["accuracy"]}, model_version=version)
    out = metric_table(spark, {"accuracy": s["accuracy"], "macro_f1": s["macro_f1"], "n_train": train.count(),
                               "n_test": scored.count()})
    train.unpersist()
    return out


def kernel_features(df: DataFrame, landmarks: DataFrame, gamma: float) -> DataFrame:
    """exp(-gamma ||x - l||^2) against each landmark row (a bounded set)."""
    marks = np.array([r.v for r in landmarks.select("vec_id", "v").orderBy("vec_id", "v").collect()], float)

    def kernel(v: pd.Series) -> pd.Series:
        x = np.stack(v)
        away = (x ** 2).sum(axis=1)[:, None] + (marks ** 2).sum(axis=1) - 2 * x @ marks.T
        return pd.Series(list(np.exp(-gamma * np.maximum(away, 0))))

    return df.withColumn("features", array_to_vector(F.pandas_udf(kernel, "array<double>")("v")))


def vector_kernel_svm(spark: SparkSession, folder: str, n_landmarks: int = LANDMARKS) -> DataFrame:
    """One-against-rest linear SVMs on radial-basis kernel features (gamma = 1 / dimensions)."""
    train, test = split_vectors(vectors(spark, folder))
    landmarks = train.orderBy("u", "vec_id").limit(n_landmarks).select("vec_id", "v")
    gamma = 1.0 / DIM
    tr = kernel_features(train, landmarks, gamma).cache()
    model = OneVsRest(classifier=LinearSVC(maxIter=50, regParam=1e-3), featuresCol="features", labelCol="label",
                      parallelism=4).fit(tr)
    scored = model.transform(kernel_features(test, landmarks, gamma))
    s = multiclass_summary(scored)
    out = metric_table(spark, {"accuracy": s["accuracy"], "macro_f1": s["macro_f1"], "n_train": tr.count(),
                               "n_test": test.count()})
    tr.unpersist()
    return out


# ---------------------------------------------------------------------------------------------
# Neighbour-graph clustering


def _leaves(data: DataFrame, trees: int, leaf: int) -> DataFrame:
    """(tree, node, vec_id): every tree halves the vectors along random directions until about ``leaf`` are left together."""
    depth = max(0, math.ceil(math.log2(max(1, data.count()) / leaf)))
    draw = np.random.default_rng(0).normal(size=(trees, depth, DIM))
    # A trace of noise by id, so that equal vectors can be halved too.
    noise = 1 + 1e-9 * seeded_unit("vec_id", "leaf")

    def project(v: pd.Series, noise: pd.Series) -> pd.Series:
        along = (np.stack(v) @ draw.reshape(-1, DIM).T + 1e-6) * noise.to_numpy()[:, None]
        return pd.Series([row.tolist() for row in along.reshape(-1, trees, depth)])

    sides = F.pandas_udf(project, "array<array<double>>")("v", noise)
    rows = materialize(data.select("vec_id", F.posexplode(sides).alias("tree", "side"), F.lit(0).cast("long").alias("node")))
    for level in range(depth):
        cuts = rows.groupBy("tree", "node").agg(F.percentile_approx(F.get("side", F.lit(level)), 0.5, 1000).alias("cut"))
        right = (F.get("side", F.lit(level)) > F.col("cut")).cast("long")
        rows = materialize(rows.join(cuts, ["tree", "node"]).select("vec_id", "tree", "side", (F.col("node") * 2 + right).alias("node")))
    return rows.select("tree", "node", "vec_id")


def nearest_neighbours(df: DataFrame, neighbours: int = 10, trees: int = 16, leaf: int = 256) -> DataFrame:
    """(src, dst, dist): about the nearest other vectors of each row of ``df`` (vec_id, v).

    Vectors are compared with those that share a leaf of a random-projection tree. Leaves follow the density of the data,
    so no distance has to be set, every vector has neighbours, and no leaf grows with the table.
    """
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        v, ids = np.stack(rows["v"]), rows["vec_id"].to_numpy()
        size = (v ** 2).sum(axis=1)
        dist = np.sqrt(np.maximum(size[:, None] + size - 2 * v @ v.T, 0))
        dist[ids[:, None] == ids] = np.inf
        near = np.argsort(dist, axis=1, kind="stable")[:, :neighbours]
        out = pd.DataFrame({"src": np.repeat(ids, near.shape[1]), "dst": ids[near].ravel(), "dist": np.take_along_axis(dist, near, 1).ravel()})
        return out[np.isfinite(out["dist"])]

    data = df.select(F.col("vec_id").cast("long").alias("vec_id"), "v")
    found = _leaves(data, trees, leaf).join(data, "vec_id").groupBy("tree", "node").applyInPandas(search, "src long, dst long, dist double")
    return top_k_per_group(found.groupBy("src", "dst").agg(F.min("dist").alias("dist")), ["src"], ["dist", "dst"], neighbours)


def neighbour_graph(df: DataFrame, neighbours: int = 10) -> DataFrame:
    """Edges (src, dst, weight) between near vectors; weights fall with the distance relative to the mean one."""
    near = materialize(nearest_neighbours(df, neighbours))
    scale = near.agg(F.avg("dist").alias("_s"))
    edges = attach_totals(near, scale).select(
        "src", "dst", F.greatest(F.exp(-(F.col("dist") / F.greatest(F.col("_s"), F.lit(1e-12))) ** 2), F.lit(1e-12)).alias("weight"))
    pair = [F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")]
    return edges.groupBy(*pair).agg(F.max("weight").alias("weight"))


def graph_clusters(df: DataFrame, k: int = 2) -> DataFrame:
    edges = neighbour_graph(df)
    pic = PowerIterationClustering(k=k, maxIter=40, srcCol="src", dstCol="dst", weightCol="weight", initMode="degree")
    assigned = pic.assignClusters(edges)
    return df.select("vec_id").join(assigned.select(F.col("id").alias("vec_id"), F.col("cluster").cast("int")), "vec_id", "left")


def neighbour_graph_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Two clusters of the nearest-neighbour graph of the vectors (rows without neighbours get null)."""
    return graph_clusters(vectors(spark, folder))


EMBEDDING_LABEL_CLUSTERS_SQL = """
WITH v AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v, label FROM embeddings
           WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64 AND label IS NOT NULL),
p AS (SELECT label, i, avg(v[i]) AS m FROM v, range(1, 65) t(i) GROUP BY label, i),
c AS (SELECT label, list(m ORDER BY i) AS centre FROM p GROUP BY label),
s AS (SELECT v.label, count(*) AS size, sum(list_sum([(v.v[i] - c.centre[i]) ^ 2 FOR i IN range(1, 65)])) AS wss
      FROM v JOIN c USING (label) GROUP BY v.label)
SELECT s.label, s.size, c.centre, s.wss FROM s JOIN c USING (label)
"""
