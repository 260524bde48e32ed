"""File-based sources and sinks beyond plain tables: libsvm, SQL over views, literal tables, dated
and labelled file sets, gzipped IDX image shards, partitioned writes and model round trips."""

from __future__ import annotations

import gzip
import struct

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, ShortType, StringType, StructField, StructType


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)


def sql_query(spark: SparkSession, text: str, views: dict[str, DataFrame]) -> DataFrame:
    """Register DataFrames as temporary views and run SQL over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def literal_table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A small inline table (a holiday list, a permissions list) with an explicit schema."""
    return spark.createDataFrame(rows, schema)


def read_dated_files(spark: SparkSession, glob: str, schema: StructType, pattern: str = r"(\d{4}-\d{2}-\d{2})",
                     start: str | None = None, end: str | None = None, sep: str = ",") -> DataFrame:
    """Rows of every matching file with ``file_date`` parsed from the file path; optional date range."""
    df = spark.read.option("sep", sep).schema(schema).csv(glob).withColumn("file_name", F.col("_metadata.file_path"))
    df = df.withColumn("file_date", F.try_to_timestamp(F.regexp_extract("file_name", pattern, 1), F.lit("yyyy-MM-dd")).cast("date"))
    if start:
        df = df.filter(F.col("file_date") >= F.lit(start).cast("date"))
    if end:
        df = df.filter(F.col("file_date") <= F.lit(end).cast("date"))
    return df


def read_labelled_files(spark: SparkSession, annotations: DataFrame, glob: str) -> DataFrame:
    """Each file's bytes beside its label from an (name, label) table, joined on the file name."""
    files = spark.read.format("binaryFile").load(glob).select(
        F.element_at(F.split("path", "/"), -1).alias("name"), "content", "length")
    return files.join(annotations, "name")


IMAGE_SCHEMA = StructType([StructField("shard", StringType()), StructField("position", LongType()),
                           StructField("height", IntegerType()), StructField("width", IntegerType()),
                           StructField("pixels", ArrayType(ShortType()))])
LABEL_SCHEMA = StructType([StructField("shard", StringType()), StructField("position", LongType()),
                           StructField("label", IntegerType())])


def _unpack_images(batches):
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
            _, count, h, w = struct.unpack(">IIII", data[:16])
            size = h * w
            for i in range(count):
                rows.append((path.rsplit("/", 1)[-1], i, h, w, list(data[16 + i * size:16 + (i + 1) * size])))
        yield pd.DataFrame(rows, columns=IMAGE_SCHEMA.fieldNames())


def _unpack_labels(batches):
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
            _, count = struct.unpack(">II", data[:8])
            rows += [(path.rsplit("/", 1)[-1], i, int(b)) for i, b in enumerate(data[8:8 + count])]
        yield pd.DataFrame(rows, columns=LABEL_SCHEMA.fieldNames())


def read_idx_images(spark: SparkSession, image_glob: str, label_glob: str, shard_key=None) -> DataFrame:
    """IDX image shards (4 skipped bytes, big-endian count, rows, columns, then bytes) beside their
    label shards (no dimensions), unpacked one shard per task and joined on (shard order, position)."""
    images = spark.read.format("binaryFile").load(image_glob).mapInPandas(_unpack_images, IMAGE_SCHEMA)
    labels = spark.read.format("binaryFile").load(label_glob).mapInPandas(_unpack_labels, LABEL_SCHEMA)
    key = shard_key or (lambda c: F.regexp_replace(c, r"-(images|labels)-idx\d-ubyte(\.gz)?$|(images|labels)", ""))
    images = images.withColumn("_k", key(F.col("shard")))
    labels = labels.withColumn("_k", key(F.col("shard"))).drop("shard")
    return images.join(labels, ["_k", "position"]).drop("_k")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write a table, optionally split by columns; partitions are replaced whole on overwrite."""
    w = df.write.mode(mode).format(fmt).option("partitionOverwriteMode", "dynamic")
    if fmt == "csv":
        w = w.option("header", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def model_roundtrip(model, path: str):
    """Save a fitted MLlib model or pipeline and load it back (the loaded one predicts the same)."""
    model.write().overwrite().save(path)
    return type(model).load(path)
