"""Parquet tables stored one per name in a folder, plus schema-first readers for raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``. Column selection and filters are pushed into the scan."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table folder as a file stream; new files that match the name arrive as micro-batches.

    ``folder`` may hold one ``<name>.parquet`` file or many part files below ``<name>/``.
    """
    if schema is None:
        schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def read_delimited(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
                   schema: StructType | None = None) -> DataFrame:
    """CSV/TSV with optional header. Without a schema, types are inferred (an extra pass)."""
    reader = spark.read.option("sep", sep).option("header", str(header).lower())
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One JSON object per line, parsed against an explicit schema."""
    return spark.read.schema(schema).json(path)


def read_file_set(spark: SparkSession, glob: str, schema: StructType, sep: str = ",",
                  header: bool = False) -> DataFrame:
    """All files matching ``glob`` as one table, each row keeping the name of its file."""
    df = spark.read.option("sep", sep).option("header", str(header).lower()).schema(schema).csv(glob)
    return df.withColumn("file_name", F.col("_metadata.file_name"))


def read_text_corpus(spark: SparkSession, glob: str) -> DataFrame:
    """One row per whole document: ``(file_name, text)``."""
    df = spark.read.option("wholetext", "true").text(glob)
    return df.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("text"))
