"""Trend changes, joint forecasts and bands on made-up series whose truth is known."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.plans.forecast import HORIZON, forecast_components, history
from quarry.plans.forecast_bands import component_bands_of, forecast_component_bands
from quarry.plans.joint_forecast import joint_forecast_of, store_joint_forecast
from quarry.plans.trend_changes import trend_changes_of

START = dt.date(2022, 1, 1)
DAYS = np.arange(730)


def frame(spark, series):
    parts = [pd.DataFrame({"series_id": k, "ds": [START + dt.timedelta(int(d)) for d in range(len(y))], "y": y}) for k, y in series.items()]
    return spark.createDataFrame(pd.concat(parts), "series_id string, ds date, y double")


def test_planted_bends_are_found_and_straight_lines_left_alone(spark):
    rng = np.random.default_rng(1)
    series, bends = {}, {}
    for i in range(60):
        bend = 0 if i < 30 else rng.choice([-1, 1]) * rng.uniform(0.3, 0.8)
        at = int(rng.integers(150, 501))
        y = 200 + rng.uniform(-0.05, 0.3) * DAYS + bend * np.maximum(DAYS - at, 0) + 8 * np.sin(2 * np.pi * DAYS / 7)
        bend_share = 0.004 * abs(y.mean()) * np.sign(bend)
        y = y - bend * np.maximum(DAYS - at, 0) + bend_share * np.maximum(DAYS - at, 0)
        series[f"s{i}"], bends[f"s{i}"] = y + rng.normal(0, 0.02 * abs(y.mean()), 730), (at, bend_share)
    found = trend_changes_of(frame(spark, series)).toPandas()
    assert found[found.series_id.isin([f"s{i}" for i in range(30)])].series_id.nunique() <= 3
    for i in range(30, 60):
        at, bend = bends[f"s{i}"]
        near = found[(found.series_id == f"s{i}") & [abs((d - START).days - at) <= 30 for d in found.change_date]]
        assert near.slope_change.sum() == pytest.approx(bend, rel=0.25), (i, at, bend, found[found.series_id == f"s{i}"])
    tenfold = trend_changes_of(frame(spark, {k: 10 * v for k, v in series.items()})).toPandas().sort_values(["series_id", "change_date"])
    found = found.sort_values(["series_id", "change_date"])
    assert list(tenfold.change_date) == list(found.change_date) and np.allclose(tenfold.slope_change, 10 * found.slope_change, rtol=0.01)


def test_one_series_foretells_another(spark):
    rng = np.random.default_rng(2)
    series = {f"a-{i}": rng.normal(50, 10, 730) for i in range(20)}
    series["a-0"] = np.append(series["a-1"][0], series["a-1"][:-1])
    series |= {"b-0": np.full(730, 3.0), "c": np.array([1.0, 2.0])}
    hist = frame(spark, series)
    out = {(r.series_id, r.step): r for r in joint_forecast_of(hist).collect()}
    assert len(out) == 22 * 28 and out["b-0", 28].yhat == 3 and out["c", 1].yhat == 2 and out["c", 1].ds == START + dt.timedelta(2)
    assert abs(out["a-0", 1].yhat - series["a-1"][-1]) < 0.1 * np.ptp(series["a-1"])


def test_bands_hold_the_true_parts(spark):
    rng = np.random.default_rng(3)
    days = np.arange(730 + HORIZON)
    epoch = (START - dt.date(1970, 1, 1)).days
    truth, series = {}, {}
    for i in range(100):
        size, phase = rng.uniform(5, 20, 2), rng.uniform(0, 6, 2)
        trend = 100 + rng.uniform(0.01, 0.1) * days
        weekly, yearly = (s * np.sin(2 * np.pi * (days + epoch) / p + f) for s, p, f in zip(size, (7, 365.25), phase))
        truth[f"s{i}"] = {"trend": trend, "weekly": weekly, "yearly": yearly}
        series[f"s{i}"] = (trend + weekly + yearly)[:730] + rng.normal(0, 0.1 * trend[:730].mean(), 730)
    out = component_bands_of(frame(spark, series)).toPandas()
    true = np.array([truth[s][c][(d - START).days] for s, c, d in zip(out.series_id, out.component, out.ds)])
    share = ((out.lower <= true) & (true <= out.upper)).groupby(out.component).mean()
    assert 0.6 <= share["weekly"] <= 0.98 and 0.6 <= share["yearly"] <= 0.98 and share["trend"] >= 0.6, share


def test_queries_cover_every_series(spark, sf0001):
    n = history(spark, sf0001).select("series_id").distinct().count()
    bands = forecast_component_bands(spark, sf0001).cache()
    assert bands.count() == 3 * HORIZON * n and bands.filter("not (lower <= value and value <= upper)").count() == 0
    parts = forecast_components(spark, sf0001).select("series_id", "ds", F.expr("stack(3, 'trend', trend, 'weekly', weekly, 'yearly', yearly) as (component, other)"))
    assert bands.join(parts, ["series_id", "ds", "component"]).filter("abs(value - other) > 1e-6 * (1 + abs(other))").count() == 0
    joint = store_joint_forecast(spark, sf0001)
    assert joint.count() == 28 * n and joint.filter("yhat is null or isnan(yhat)").count() == 0
