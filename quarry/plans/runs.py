"""Training-run log: best run per experiment and the latest registered version per model.

The log is append-only (one row per run); both reports are single grouped aggregates whose
arg-max is a ``min_by``/``max_by`` on a struct, so tie rules are explicit and layout-free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import read_table


def runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_runs")


def metric_value(name: str) -> F.Column:
    """The first non-null value logged under ``name`` in the run's metrics array."""
    hits = F.filter("metrics", lambda m: (m["name"] == F.lit(name)) & m["value"].isNotNull())
    return F.try_element_at(hits, F.lit(1))["value"]


def best_runs_of(log: DataFrame, metric: str = "AUC", status: str = "Completed") -> DataFrame:
    ranked = log.filter(F.col("status") == status).withColumn("_m", metric_value(metric)).filter(F.col("_m").isNotNull())
    best = F.min_by(F.struct("run_id", "_m", "model_name"), F.struct(-F.col("_m"), F.col("started_ts"), F.col("run_id")))
    per = ranked.groupBy("experiment").agg(best.alias("_b"), F.count(F.lit(1)).alias("n_ranked"))
    return per.select("experiment", F.col("_b.run_id").alias("best_run_id"), F.col("_b._m").alias("best_auc"),
                      F.col("_b.model_name").alias("model_name"), "n_ranked")


def best_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per experiment: the completed run with the highest AUC (ties: earlier start, smaller id)."""
    return best_runs_of(runs(spark, folder))


def latest_versions_of(log: DataFrame) -> DataFrame:
    reg = log.filter(F.col("model_version").isNotNull())
    latest = F.max_by(F.struct("model_version", "run_id", "started_ts"),
                      F.struct(F.col("model_version"), F.col("started_ts"), F.col("run_id")))
    per = reg.groupBy("model_name").agg(latest.alias("_l"), F.count_distinct("model_version").alias("n_versions"))
    return per.select("model_name", F.col("_l.model_version").alias("latest_version"), F.col("_l.run_id").alias("run_id"),
                      F.col("_l.started_ts").alias("registered_ts"), "n_versions")


def latest_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Per model name: the latest registered version and the run that produced it."""
    return latest_versions_of(runs(spark, folder))


BEST_RUNS_SQL = """
WITH r AS (SELECT *, list_filter(metrics, lambda m: m.name = 'AUC' AND m.value IS NOT NULL)[1].value AS auc
           FROM model_runs WHERE status = 'Completed')
SELECT experiment, arg_min(run_id, (-auc, started_ts, run_id)) AS best_run_id, max(auc) AS best_auc,
       arg_min(model_name, (-auc, started_ts, run_id)) AS model_name, count(*) AS n_ranked
FROM r WHERE auc IS NOT NULL GROUP BY experiment
"""

LATEST_MODEL_VERSIONS_SQL = """
SELECT model_name, max(model_version) AS latest_version,
       arg_max(run_id, (model_version, started_ts, run_id)) AS run_id,
       arg_max(started_ts, (model_version, started_ts, run_id)) AS registered_ts,
       count(DISTINCT model_version) AS n_versions
FROM model_runs WHERE model_version IS NOT NULL GROUP BY model_name
"""
