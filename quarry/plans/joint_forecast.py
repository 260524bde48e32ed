"""Forecasts of series that foretell each other: one autoregression over all series of a store.

The next day's value of each series is predicted from the last seven days of all series of its store. The fit works
on days x days matrices, so a store may have many more inputs than days. How much each series trusts the
others is chosen for it by cross-validation in closed form.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.forecast import history

LAGS = 7
STEPS = 28
PENALTIES = 10.0 ** np.arange(-8, 5)


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge coefficients (inputs x series), with the penalty of least generalised cross-validation error per series."""
    left, size, right = np.linalg.svd(x, full_matrices=False)
    seen, best, error = left.T @ y, np.zeros((x.shape[1], y.shape[1])), np.full(y.shape[1], np.inf)
    outside = (y ** 2).sum(axis=0) - (seen ** 2).sum(axis=0)
    for penalty in PENALTIES * max(1e-12, (size ** 2).mean()):
        kept = size ** 2 / (size ** 2 + penalty)
        missed = np.maximum(outside, 0) + (((1 - kept)[:, None] * seen) ** 2).sum(axis=0)
        now = missed / max(1e-3, len(y) - 1 - kept.sum()) ** 2
        better = now < error
        best[:, better] = right.T @ ((kept / np.maximum(size, 1e-150))[:, None] * seen[:, better])
        error = np.minimum(error, now)
    return best


def roll_forward(values: np.ndarray, lags: int = LAGS, steps: int = STEPS) -> np.ndarray:
    """The next ``steps`` rows of ``values`` (days x series, without gaps)."""
    centre, spread = values.mean(axis=0), values.std(axis=0)
    spread = np.where(spread > 0, spread, 1.0)
    scaled = (values - centre) / spread
    if len(scaled) < 2 * lags:
        return np.repeat(values[-1:], steps, axis=0)
    x = np.hstack([scaled[lags - k:len(scaled) - k] for k in range(1, lags + 1)])
    y = scaled[lags:]
    x_mean, y_mean = x.mean(axis=0), y.mean(axis=0)
    weights = _fit(x - x_mean, y - y_mean)
    low, high = scaled.min(axis=0), scaled.max(axis=0)
    for _ in range(steps):
        now = np.hstack([scaled[-k] for k in range(1, lags + 1)])
        # Half a range beyond history is the limit, so errors can't build up from step to step.
        step = np.clip((now - x_mean) @ weights + y_mean, low - (high - low) / 2, high + (high - low) / 2)
        scaled = np.vstack([scaled, step])
    return scaled[-steps:] * spread + centre


def joint_forecast_of(hist: DataFrame, steps: int = STEPS) -> DataFrame:
    """series_id, ds, step and yhat for the days after each store's last day in ``hist`` (series_id, ds, y).

    A store is what stands before the first '-' of series_id. Missing days are filled along a line between their
    neighbours, and at the ends with the nearest value. With under two weeks of history the last value goes on.
    """
    def forecast(frame: pd.DataFrame) -> pd.DataFrame:
        wide = frame.pivot_table(index="day", columns="series_id", values="y", aggfunc="last")
        wide = wide.reindex(range(wide.index.min(), wide.index.max() + 1)).interpolate(limit_direction="both")
        ahead = roll_forward(wide.to_numpy(float), steps=steps)
        return pd.DataFrame({"series_id": np.repeat(wide.columns.to_numpy(), steps), "day": np.tile(wide.index.max() + np.arange(1, steps + 1), wide.shape[1]),
                             "step": np.tile(np.arange(1, steps + 1), wide.shape[1]), "yhat": ahead.T.ravel()})

    day = F.datediff("ds", F.lit("1970-01-01").cast("date")).alias("day")
    rows = hist.filter("y is not null").select("series_id", day, F.col("y").cast("double").alias("y"))
    found = rows.groupBy(F.substring_index("series_id", "-", 1)).applyInPandas(forecast, "series_id string, day int, step int, yhat double")
    return found.select("series_id", F.date_from_unix_date("day").alias("ds"), "step", "yhat")


def store_joint_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """All demand series of a store 28 days ahead, each from the last week of all of them."""
    return joint_forecast_of(history(spark, folder))
