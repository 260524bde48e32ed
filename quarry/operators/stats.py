"""Statistics that stay exact and distributed.

``exact_percentiles`` gives linearly interpolated percentiles per group without gathering a group
into one task: values are ranked with ``global_position`` (range partitions, split further by a
random tie-break so a value shared by a third of the rows still spreads over many tasks), each
group's first position comes from a grouped minimum, and only the rows at the needed ranks are
joined to a small table of wanted ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import global_position


def exact_percentiles(df: DataFrame, by: Sequence[str], value: Column | str,
                      probs: Sequence[float]) -> DataFrame:
    """One row per group and probability: ``(*by, prob, value)``, interpolated like numpy's default.

    Nulls and NaN are ignored. Groups without values give no row.
    """
    v = F.col(value) if isinstance(value, str) else value
    vals = (df.select(*[F.col(b) for b in by], v.cast("double").alias("_v"))
            .filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
            .withColumn("_tb", F.rand(7)))
    ranked = global_position(vals, [*by, "_v", "_tb"], "_pos")
    groups = ranked.groupBy(*by).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    prob_arr = F.array(*[F.lit(float(p)) for p in probs])
    wanted = (groups.select(*by, "_start", "_n", F.explode(prob_arr).alias("prob"))
              .withColumn("_h", (F.col("_n") - 1) * F.col("prob"))
              .withColumn("_lo", F.floor("_h"))
              .withColumn("_frac", F.col("_h") - F.col("_lo"))
              .select(*by, "prob", "_start",
                      F.explode(F.array(
                          F.struct(F.col("_lo").alias("_r"), (1 - F.col("_frac")).alias("_w")),
                          F.struct(F.ceil("_h").alias("_r"), F.col("_frac").alias("_w")))).alias("_p"))
              .select(*by, "prob", (F.col("_start") + F.col("_p._r")).alias("_pos"), F.col("_p._w").alias("_w"))
              .filter(F.col("_w") > 0))
    joined = ranked.select(*by, "_pos", "_v").join(wanted, [*by, "_pos"])
    return joined.groupBy(*by, "prob").agg(F.sum(F.col("_w") * F.col("_v")).alias("value"))


def percentile_columns(df: DataFrame, by: Sequence[str], value: Column | str,
                       named_probs: dict[str, float]) -> DataFrame:
    """``exact_percentiles`` pivoted to one column per name, one row per group."""
    long = exact_percentiles(df, by, value, list(named_probs.values()))
    aggs = [F.max(F.when(F.col("prob") == F.lit(float(p)), F.col("value"))).alias(name)
            for name, p in named_probs.items()]
    return long.groupBy(*by).agg(*aggs)


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate (grand totals) to every row.

    ``totals`` is a global aggregate, so it has exactly one row; it is broadcast and matched on a
    constant key, which keeps the join an equi-join with no shuffle of ``df``.
    """
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(totals.withColumn("_one", F.lit(1))), "_one").drop("_one"))
