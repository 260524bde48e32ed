"""How sure a forecast is of its trend, weekly and yearly part.

Every part is a sum of fitted terms, so its error follows from the errors of their coefficients, given the
data and the priors of the fit. The trend's error also grows with slope changes still to come, which are taken
to be as frequent and as large as those of the past.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ridge import design_matrix
from quarry.plans.forecast import GROUPS, HISTORY_SHARE, HORIZON, N_CHANGEPOINTS, Z80, design, fit_series, future_days, history, penalties

PARTS = ("trend", "weekly", "yearly")


def part_errors(x: np.ndarray, gram: np.ndarray, sigma: float, coef: np.ndarray, ahead: np.ndarray) -> dict[str, np.ndarray]:
    """Standard error of each part at the rows ``x``, which lie ``ahead`` (in lengths of history) of its end."""
    spread = sigma ** 2 * np.linalg.pinv(gram + np.diag(penalties()))
    out = {}
    for name in PARTS:
        start, n = GROUPS[name]
        part = x[:, start:start + n]
        out[name] = np.sqrt(np.maximum(((part @ spread[start:start + n, start:start + n]) * part).sum(axis=1), 0))
    # A change of slope s after a time u moves the trend by s * (ahead - u); changes come at the rate of the past.
    past = np.mean(coef[2:2 + N_CHANGEPOINTS] ** 2) * N_CHANGEPOINTS / HISTORY_SHARE
    out["trend"] = np.maximum.accumulate(np.sqrt(out["trend"] ** 2 + past * ahead ** 3 / 3))
    return out


def component_bands_of(hist: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """series_id, ds, component, value, and the 80% band lower to upper, for the days after each series' history."""
    keys = ["series_id"]
    spans, state = fit_series(hist, keys)
    rows = design(future_days(spans, keys, horizon), spans, keys).join(spans.select(*keys, "t_scale"), keys)
    ahead = (F.datediff("ds", "last_ds") / F.col("t_scale")).alias("ahead")
    day = F.datediff("ds", F.lit("1970-01-01").cast("date")).alias("day")

    def bands(days: pd.DataFrame, fits: pd.DataFrame) -> pd.DataFrame:
        days, fit = days.sort_values("day"), fits.iloc[0]
        x, coef = design_matrix(list(days["x"])), np.asarray(fit["coef"], float)
        gram = np.asarray(fit["gram"], float).reshape(len(coef), -1)
        errors = part_errors(x, gram, float(fit["sigma"]), coef, days["ahead"].to_numpy(float))
        found = []
        for name in PARTS:
            start, n = GROUPS[name]
            value = x[:, start:start + n] @ coef[start:start + n]
            found.append(pd.DataFrame({"series_id": fit["series_id"], "day": days["day"], "component": name, "value": value,
                                       "lower": value - Z80 * errors[name], "upper": value + Z80 * errors[name]}))
        return pd.concat(found)

    found = rows.select(*keys, day, ahead, "x").groupBy(*keys).cogroup(state.select(*keys, "coef", "gram", "sigma").groupBy(*keys)).applyInPandas(
        bands, "series_id string, day int, component string, value double, lower double, upper double")
    return found.select("series_id", F.date_from_unix_date("day").alias("ds"), "component", "value", "lower", "upper")


def forecast_component_bands(spark: SparkSession, folder: str) -> DataFrame:
    """80% bands for the trend, weekly and yearly part of every demand forecast."""
    return component_bands_of(history(spark, folder))
