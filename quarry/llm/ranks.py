"""Zero-based ranks within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def ranks(rows: DataFrame, by: list[str], order: list[Column], name: str) -> DataFrame:
    """``rows`` with ``name``: each row's place (from 0) in its group of ``by`` along ``order``.

    Rows are range-partitioned, numbered inside their partition, and shifted by the number of rows that
    earlier partitions hold of the same group: one small row per partition and group. Equal rows get
    different places. The numbered rows are checkpointed, so both uses see the same partitions.
    """
    columns = [*[F.col(c) for c in by], *order]
    parts = rows.repartitionByRange(*columns, F.rand(17)) if columns else rows
    numbered = parts.sortWithinPartitions(*columns).withColumns(
        {"_part": F.spark_partition_id(), "_line": F.monotonically_increasing_id()})
    numbered = materialize(numbered)
    held = numbered.groupBy(*by, "_part").agg(F.count("*").alias("_n"), F.min("_line").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    held = held.withColumn("_before", F.coalesce(before, F.lit(0)))
    joined = numbered.join(F.broadcast(held), [*by, "_part"])
    return joined.withColumn(name, F.col("_line") - F.col("_first") + F.col("_before")).drop("_part", "_line", "_n", "_first", "_before")
