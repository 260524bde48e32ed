"""From raw documents to training shards: filter, de-duplicate, decontaminate, mix and shard.

Each stage takes the session, the documents so far and the folder of tables, and returns a DataFrame.
``run`` writes every stage's result as Parquet below the shared work folder and reads it back, so a
stage starts from stored rows and a lost executor repeats one stage's tasks only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.decontamination import remove_contamination
from quarry.llm.mixing import mix_documents
from quarry.llm.near_duplicates import keep_one_of_each
from quarry.llm.quality import keep_good_texts
from quarry.llm.sharding import shard_documents
from quarry.session import fresh_work_path
from quarry.sources import read_table


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return keep_good_texts(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document stays of every group of near duplicates."""
    return keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of the ``benchmark`` table are cut out; documents that are mostly such passages go."""
    return remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Small languages gain weight: every document stays, some are repeated."""
    return mix_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row gets a shard and its place there."""
    return shard_documents(docs)


STAGES = [
    ("quality", drop_junk),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_languages),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the result is the sharded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
