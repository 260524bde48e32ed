"""Time-series frame operators: future frames, outlier masking, multiplicative terms, regressors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def future_frame(df: DataFrame, by: str, periods: int, freq: str = "day", ds: str = "ds",
                 hours: Sequence[int] | None = None) -> DataFrame:
    """History plus ``periods`` future days, hours or month starts per series (optionally only some hours)."""
    last = df.groupBy(by).agg(F.max(ds).alias("_last"))
    if freq == "day":
        fut = last.select(by, F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", periods))).alias(ds))
    elif freq == "month":
        fut = last.select(by, F.explode(F.sequence(F.add_months(F.trunc("_last", "month"), 1),
                                                   F.add_months(F.trunc("_last", "month"), periods),
                                                   F.expr("INTERVAL 1 MONTH"))).alias(ds))
    else:
        fut = last.select(by, F.explode(F.sequence(F.col("_last") + F.expr("INTERVAL 1 HOUR"),
                                                   F.col("_last") + F.expr(f"INTERVAL {periods} HOURS"),
                                                   F.expr("INTERVAL 1 HOUR"))).alias(ds))
        if hours is not None:
            fut = fut.filter(F.hour(ds).isin(*hours))
    return df.select(by, ds).unionByName(fut)


def mask_outliers(df: DataFrame, ranges: Sequence[tuple[str, str]], ds: str = "ds", y: str = "y") -> DataFrame:
    """Set ``y`` to null strictly between each pair of dates, keeping the rows."""
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | ((F.col(ds) > F.lit(lo).cast(df.schema[ds].dataType)) & (F.col(ds) < F.lit(hi).cast(df.schema[ds].dataType)))
    return df.withColumn(y, F.when(cond, F.lit(None)).otherwise(F.col(y)))


def multiplicative_terms(trend: str, terms: Sequence[str]) -> dict:
    """Seasonal columns scaled by the trend (terms whose effect grows with the level)."""
    return {f"{t}_x_trend": F.col(t) * F.col(trend) for t in terms}


def regressor_effects(history: DataFrame, future: DataFrame, regressors: Sequence[str]) -> DataFrame:
    """Extra regressors must be known for history and future alike: fails on a missing future value."""
    missing = future.filter(" OR ".join(f"`{r}` IS NULL" for r in regressors)).limit(1).count()
    if missing:
        raise ValueError(f"future rows lack values for {list(regressors)}")
    return history.unionByName(future, allowMissingColumns=True)
