"""Run log and model versions as plain tables in the shared folder.

A run is one appended row with the same columns as the training-run log the reports read
(``run_id, experiment, model_name, model_version, status, started_ts, ended_ts, params, metrics``),
so ``runs.best_runs_of`` and ``runs.latest_versions_of`` work on it unchanged. A registered model is
a saved MLlib pipeline under ``models/<name>/<version>``; the version is one more than the largest
version logged for the name. Appends are single-writer: concurrent registrations of one name need
an external lock.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, StringType, StructField, StructType,
                               TimestampNTZType)

from quarry.session import work_path

RUN_SCHEMA = StructType([
    StructField("run_id", StringType()), StructField("experiment", StringType()),
    StructField("model_name", StringType()), StructField("model_version", IntegerType()),
    StructField("status", StringType()), StructField("started_ts", TimestampNTZType()),
    StructField("ended_ts", TimestampNTZType()), StructField("params", StringType()),
    StructField("metrics", ArrayType(StructType([StructField("name", StringType()), StructField("value", DoubleType())]))),
])


def registry_dir(spark: SparkSession) -> str:
    return work_path(spark, "registry")


def run_log(spark: SparkSession, root: str | None = None) -> DataFrame:
    root = root or registry_dir(spark)
    try:
        return spark.read.schema(RUN_SCHEMA).parquet(f"{root}/runs")
    except AnalysisException:
        return spark.createDataFrame([], RUN_SCHEMA)


def next_version(spark: SparkSession, model_name: str, root: str | None = None) -> int:
    latest = run_log(spark, root).filter(F.col("model_name") == model_name).agg(F.max("model_version")).first()[0]
    return int(latest or 0) + 1


def log_run(spark: SparkSession, experiment: str, model_name: str, params: dict, metrics: dict,
            model_version: int | None = None, started: dt.datetime | None = None, root: str | None = None) -> str:
    """Append one completed run; returns its run_id."""
    root = root or registry_dir(spark)
    run_id = uuid.uuid4().hex
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = (run_id, experiment, model_name, model_version, "Completed", started or now, now,
           json.dumps(params, sort_keys=True), [(k, float(v) if v is not None else None) for k, v in metrics.items()])
    spark.createDataFrame([row], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/runs")
    return run_id


def register_model(spark: SparkSession, model, model_name: str, root: str | None = None) -> tuple[int, str]:
    """Save ``model`` as the next version of ``model_name``; returns (version, path)."""
    root = root or registry_dir(spark)
    version = next_version(spark, model_name, root)
    path = f"{root}/models/{model_name}/{version}"
    model.write().overwrite().save(path)
    return version, path


def latest_model_path(spark: SparkSession, model_name: str, root: str | None = None) -> str | None:
    root = root or registry_dir(spark)
    latest = run_log(spark, root).filter(F.col("model_name") == model_name).agg(F.max("model_version")).first()[0]
    return None if latest is None else f"{root}/models/{model_name}/{int(latest)}"


def model_path(spark: SparkSession, model_name: str, params: dict, root: str | None = None) -> str | None:
    """The latest version of ``model_name`` that was logged with exactly these ``params``."""
    root = root or registry_dir(spark)
    same = run_log(spark, root).filter((F.col("model_name") == model_name) & (F.col("params") == json.dumps(params, sort_keys=True)))
    latest = same.agg(F.max("model_version")).first()[0]
    return None if latest is None else f"{root}/models/{model_name}/{int(latest)}"
