"""Order-dependent operators that stay distributed.

A global position (row 1..n in some total order) normally needs one task to see every row.
``global_position`` avoids that: the rows are range-partitioned on the order, each range is
numbered locally, and a tiny table of per-range counts (one row per partition, so its size is
bounded by the partition count, not the data) supplies each range's offset through a broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def _sort_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_position(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                    num_ranges: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``, which must be a total order.

    Two shuffles, both balanced: a range partitioning on the order and a regrouping of each
    range into one window partition. No stage holds more than one range. The numbered ranges are
    checkpointed (to ``spark.checkpoint.dir``) because the range bounds come from a sample and
    the offsets must be computed from exactly the same ranges as the local numbers.
    """
    spark = df.sparkSession
    if num_ranges is None:
        num_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _sort_columns(order)
    ranged = df.repartitionByRange(num_ranges, *cols).withColumn("_range", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*cols)))
    # Materialise once: the range bounds come from a sample, so two recomputations could disagree.
    local = materialize(local)
    counts = local.groupBy("_range").agg(F.max("_local").alias("_n"))
    offsets = counts.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("long"))
            .drop("_range", "_local", "_offset"))


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int,
                    rank_name: str | None = None) -> DataFrame:
    """Rows ranked 1..k within each group of ``by`` (ties broken by ``order``, which should be total).

    The ``row_number() <= k`` filter is planned as a window group limit: every map task keeps only
    its own top k per group before the shuffle, so a hot group moves at most k rows per task.
    """
    spark = df.sparkSession
    limit_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if int(spark.conf.get(limit_key, "1000")) < k:
        spark.conf.set(limit_key, str(k))  # let the map-side limit apply to this k
    cols = _sort_columns(order)
    rn = rank_name or "_rank"
    ranked = df.withColumn(rn, F.row_number().over(Window.partitionBy(*by).orderBy(*cols)))
    ranked = ranked.filter(F.col(rn) <= k)
    return ranked if rank_name else ranked.drop(rn)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The first row per key under ``order`` (for example the latest load of a record)."""
    return top_k_per_group(df, keys, order, 1)


def running_totals(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                   values: dict[str, Column | str], inclusive: bool = True) -> DataFrame:
    """Add, per group of ``by``, the running sum of each value along ``order`` (a total order
    within the group). ``inclusive=False`` gives the sum of the rows strictly before.

    Computed like ``global_position``: range partitions on ``(by, order)``, local running sums
    per range, range totals as a broadcast offset table (one row per partition), and each group's
    starting total from a grouped minimum - so a group larger than any task is never gathered.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in [*by, *order]]
    vals = {k: (F.col(v) if isinstance(v, str) else v) for k, v in values.items()}
    base = df.withColumns({f"_v_{k}": v.cast("double") for k, v in vals.items()})
    ranged = base.repartitionByRange(n, *cols).withColumn("_range", F.spark_partition_id())
    w = Window.partitionBy("_range").orderBy(*cols).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumns({f"_c_{k}": F.sum(f"_v_{k}").over(w) for k in vals}) \
        .withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*cols)))
    local = materialize(local)
    totals = local.groupBy("_range").agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in vals])
    prior = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *[F.coalesce(F.sum(f"_t_{k}").over(prior), F.lit(0.0)).alias(f"_o_{k}")
                                         for k in vals])
    glob = local.join(F.broadcast(offsets), "_range").withColumns(
        {f"_g_{k}": F.col(f"_c_{k}") + F.col(f"_o_{k}") for k in vals})
    if by:
        first = F.struct(F.col("_range"), F.col("_local"))
        starts = glob.groupBy(*by).agg(*[F.min_by(F.col(f"_g_{k}") - F.col(f"_v_{k}"), first).alias(f"_s_{k}")
                                         for k in vals])
        glob = glob.join(starts, list(by))
    else:
        glob = glob.withColumns({f"_s_{k}": F.lit(0.0) for k in vals})
    out = glob.withColumns({
        k: (F.col(f"_g_{k}") - F.col(f"_s_{k}") - (F.lit(0.0) if inclusive else F.col(f"_v_{k}")))
        for k in vals})
    drop = [c for c in out.columns if c.startswith(("_v_", "_c_", "_o_", "_g_", "_s_", "_t_"))]
    return out.drop(*drop, "_range", "_local")
