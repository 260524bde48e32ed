"""Session helpers: a sensible default session and access to the shared work folder."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Per-group top-k filters (row_number <= k) are cut map-side up to this k.
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "quarry", conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs assume (UTC, AQE, Arrow)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs put intermediate tables, saved models and stream checkpoints below it, so every
    executor sees them and they survive the loss of a machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for outputs a job owns."""
    return "/".join([shared_dir(spark), "quarry", *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path below the shared folder, for one run's scratch output."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def publish(df: DataFrame, name: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> DataFrame:
    """Store ``df`` as a new version of the table ``name`` and return the stored rows.

    Each run writes a version of its own: a rerun repeats and loses nothing, and whoever still reads an
    older version isn't disturbed. ``published`` reads the latest one.
    """
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dt%H%M%S%f}{uuid.uuid4().hex[:6]}"
    path = f"{work_path(df.sparkSession, 'tables', name)}/version={version}"
    df.write.partitionBy(*partition_by).format(fmt).save(path)
    files, place = _files(df.sparkSession, f"{path}/{_SCHEMA}")
    out = files.create(place, True)
    out.write(bytearray(df.schema.json(), "utf-8"))
    out.close()
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


#: Written last into each version, so a version without it is incomplete. Readers skip such names.
_SCHEMA = "_schema.json"


def _files(spark: SparkSession, path: str) -> tuple:
    """The file system that ``path`` is on, and the path as that system knows it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def is_published(spark: SparkSession, name: str) -> bool:
    """Whether a run has stored the table ``name``."""
    return _latest_version(spark, name) is not None


def _latest_version(spark: SparkSession, name: str) -> str | None:
    files, place = _files(spark, work_path(spark, "tables", name))
    found = files.globStatus(_files(spark, f"{place}/version=*/{_SCHEMA}")[1]) or []
    return max((f.getPath().getParent().toString() for f in found), default=None)


def published(spark: SparkSession, name: str, fmt: str = "parquet") -> DataFrame:
    """The latest complete version of a table that a job stored with ``publish``, even if it has no rows."""
    path = _latest_version(spark, name)
    if path is None:
        raise LookupError(f"no run has stored the table {name}")
    if fmt == "text":  # always one column, named value
        return spark.read.text(path)
    files, place = _files(spark, f"{path}/{_SCHEMA}")
    stored = files.open(place)
    schema = StructType.fromJson(json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stored, "UTF-8")))
    stored.close()
    return spark.read.schema(schema).format(fmt).load(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be handed to local file APIs."""
    return path[5:] if path.startswith("file:") else path


def ensure_dir(path: str) -> str:
    os.makedirs(local_path(path), exist_ok=True)
    return path


def materialize(df):
    """Checkpoint ``df`` eagerly into the shared folder and return the checkpointed frame.

    Uses the context's checkpoint folder, or ``spark.checkpoint.dir`` when the context has none yet;
    never invents a folder.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        path = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not path:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        sc.setCheckpointDir(path)
    return df.checkpoint(eager=True)
