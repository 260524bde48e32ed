"""Forecasting many demand series at once.

The model per series is the additive decomposition of Taylor and Letham ("Forecasting at scale",
2018): a piecewise-linear trend with 25 possible slope changes in the first 80% of history,
weekly and yearly Fourier waves, and one effect per event day offset. It is fitted by penalised
least squares (prior scales become ridge penalties), not by the original's sampler, so numbers
differ from that library while the decomposition is the same.

Work split: Spark builds every design row as a Column array (also for future days), groups rows
by series (a group is bounded by the calendar span, which does not grow with the data), and a
small NumPy solve per group returns coefficients plus the sufficient statistics. Predictions,
components and intervals are dot products evaluated back in Spark. Backtests replicate history
once per cutoff (a handful per series) and fit each (series, cutoff) group independently.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DateType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from quarry.operators.ridge import design_matrix, fit_stats
from quarry.operators.stats import exact_percentiles
from quarry.session import is_published, materialize, publish, published
from quarry.plans.demand import EVENTS, YEARLY_ORDER, YEARLY_PERIOD, WEEKLY_ORDER, WEEKLY_PERIOD, calendar_days, fourier, snapshot

N_CHANGEPOINTS = 25
HISTORY_SHARE = 0.8
HORIZON = 90
Z80 = 1.2815515655446004  # standard normal quantile for a central 80% interval
NOISE = 0.1  # nominal noise level of y / max|y|, turning prior scales into ridge penalties
SCALES = {"changepoint": 0.05, "seasonality": 10.0, "events": 10.0}
EVENT_OFFSETS = [f"{name}:{off}" for name, _, lo, hi in EVENTS for off in range(lo, hi + 1)]
N_TREND = 2 + N_CHANGEPOINTS
GROUPS = {"trend": (0, N_TREND), "weekly": (N_TREND, 2 * WEEKLY_ORDER),
          "yearly": (N_TREND + 2 * WEEKLY_ORDER, 2 * YEARLY_ORDER),
          "events": (N_TREND + 2 * WEEKLY_ORDER + 2 * YEARLY_ORDER, len(EVENT_OFFSETS))}
N_FEATURES = sum(n for _, n in GROUPS.values())


def penalties(changepoint: float = SCALES["changepoint"], seasonality: float = SCALES["seasonality"],
              events: float = SCALES["events"]) -> np.ndarray:
    def lam(scale: float) -> float:
        return (NOISE / scale) ** 2

    return np.array([1e-8, 1e-8] + [lam(changepoint)] * N_CHANGEPOINTS
                    + [lam(seasonality)] * (2 * WEEKLY_ORDER + 2 * YEARLY_ORDER) + [lam(events)] * len(EVENT_OFFSETS))


def history(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows with a known y: the training history of every series."""
    return snapshot(spark, folder).filter(F.col("y").isNotNull()).select("series_id", "ds", "y")


def spans_of(train: DataFrame, keys: list[str]) -> DataFrame:
    """Per fit key: first and last training day and the time scale in days."""
    return train.groupBy(*keys).agg(F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds")).withColumn(
        "t_scale", F.greatest(F.datediff("last_ds", "first_ds"), F.lit(1)))


def event_labels(spark: SparkSession) -> DataFrame:
    """(ds, labels): the event day offsets falling on each calendar day (a small fixed table)."""
    cal = calendar_days(spark).select("ds", F.concat_ws(":", "event", F.col("offset").cast("string")).alias("label"))
    return cal.groupBy("ds").agg(F.collect_set("label").alias("_labels"))


def design(rows: DataFrame, spans: DataFrame, keys: list[str], with_trend_breaks: bool = True,
           with_events: bool = True) -> DataFrame:
    """Adds ``x``: [1, ts, hinges..., weekly, yearly, event offsets] for each row of ``rows``."""
    spark = rows.sparkSession
    j = rows.join(spans.select(*keys, "first_ds", "t_scale"), keys)
    ts = F.datediff("ds", "first_ds") / F.col("t_scale")
    t = F.datediff(F.col("ds"), F.lit("1970-01-01").cast("date")).cast("double")
    trend = [F.lit(1.0), ts]
    if with_trend_breaks:
        cps = [HISTORY_SHARE * k / N_CHANGEPOINTS for k in range(1, N_CHANGEPOINTS + 1)]
        trend += [F.greatest(ts - F.lit(c), F.lit(0.0)) for c in cps]
    parts = [F.array(*trend), fourier(t, WEEKLY_PERIOD, WEEKLY_ORDER), fourier(t, YEARLY_PERIOD, YEARLY_ORDER)]
    if with_events:
        j = j.join(F.broadcast(event_labels(spark)), "ds", "left")
        labels = F.coalesce(F.col("_labels"), F.array().cast("array<string>"))
        parts.append(F.array(*[F.array_contains(labels, F.lit(lbl)).cast("double") for lbl in EVENT_OFFSETS]))
        j = j.withColumn("x", F.concat(*parts)).drop("_labels")
    else:
        j = j.withColumn("x", F.concat(*parts))
    return j.drop("t_scale")


def _state_schema(keys: list[str], key_types: dict) -> StructType:
    fields = [StructField(k, key_types[k]) for k in keys]
    fields += [StructField("n", LongType()), StructField("y_scale", DoubleType()),
               StructField("coef", ArrayType(DoubleType())), StructField("sigma", DoubleType()),
               StructField("gram", ArrayType(DoubleType())),
               StructField("xty", ArrayType(DoubleType())), StructField("yty", DoubleType()),
               StructField("cal_h", ArrayType(IntegerType())), StructField("cal_z", ArrayType(DoubleType()))]
    return StructType(fields)


def _state_row(key_values: dict, gram, xty, yty, n, y_scale, penalty, cal: tuple[list, list] = ([], [])) -> dict:
    """A state row; ``cal`` holds the held-out errors that set interval widths, which an update keeps."""
    st = fit_stats(gram, xty, yty, n, penalty)
    return {**key_values, "n": int(n), "y_scale": float(y_scale), "coef": list(st["beta"] * y_scale),
            "sigma": st["sigma"] * y_scale, "gram": list(gram.ravel()), "xty": list(xty), "yty": float(yty),
            "cal_h": [int(h) for h in cal[0]], "cal_z": [float(z) for z in cal[1]]}


CALIBRATION_DAYS = 90
CALIBRATION_WINDOW = 2  # weeks pooled on each side of a horizon week


def holdout_errors(x: np.ndarray, ys: np.ndarray, day: np.ndarray, penalty: np.ndarray) -> tuple[list, list]:
    """Refit without the last quarter of the group's days, at most ``CALIBRATION_DAYS``, and return
    (horizon day, error / sigma) on the days left out.

    These honest out-of-sample errors set the interval widths by horizon; only the group's own
    rows are used, so a backtest cutoff never sees data after it.
    """
    split = day.max() - min(CALIBRATION_DAYS, (day.max() - day.min()) // 4)
    held = day > split
    if not held.any():
        return [], []
    xa, ya = x[~held], ys[~held]
    st = fit_stats(xa.T @ xa, xa.T @ ya, float(ya @ ya), len(ya), penalty)
    if st["sigma"] <= 0:
        return [], []
    return list(day[held] - split), list((ys[held] - x[held] @ st["beta"]) / st["sigma"])


def fit_states(train_x: DataFrame, keys: list[str], penalty: np.ndarray, target: str = "y",
               calibrate: bool = True) -> DataFrame:
    """One fitted state per key group: coefficients (in y units), residual scale, sufficient stats."""
    key_types = {f.name: f.dataType for f in train_x.schema.fields if f.name in keys}
    schema = _state_schema(keys, key_types)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        x = design_matrix(list(pdf["x"]))
        y = pdf[target].to_numpy(dtype=float)
        y_scale = float(np.max(np.abs(y))) if len(y) and np.max(np.abs(y)) > 0 else 1.0
        ys = y / y_scale
        cal = holdout_errors(x, ys, pdf["_day"].to_numpy(dtype=int), penalty) if calibrate else ([], [])
        row = _state_row({k: pdf[k].iloc[0] for k in keys}, x.T @ x, x.T @ ys, float(ys @ ys), len(ys), y_scale,
                         penalty, cal)
        return pd.DataFrame([row])

    day = F.datediff(F.col("ds"), F.lit("1970-01-01").cast("date")).alias("_day")
    # One fit per group: states feed several joins, so they are written once to the checkpoint folder.
    return materialize(train_x.select(*keys, "x", target, day).groupBy(*keys).applyInPandas(fit, schema))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda u, v: u * v), F.lit(0.0), lambda acc, v: acc + v)


#: Series with about as long a history, by powers of two, share their held-out errors.
HISTORY_CLASS = "cast(floor(log2(n)) as int) as _class"


def calibration(state: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` group and history class: ``_cal``, an array by horizon week of the 10% and 90% quantiles of
    the held-out standardised errors, pooled over the group's series and over neighbouring weeks."""
    by = [*by, "_class"]
    z = (state.selectExpr("*", HISTORY_CLASS).select(*by, F.explode(F.arrays_zip("cal_h", "cal_z")).alias("_c"))
         .select(*by, F.ceil(F.col("_c.cal_h") / 7).cast("int").alias("_w"), F.col("_c.cal_z").alias("_z"))
         .select(*by, F.explode(F.sequence(F.col("_w") - CALIBRATION_WINDOW, F.col("_w") + CALIBRATION_WINDOW)).alias("_week"), "_z")
         .filter(F.col("_week").between(1, -(-CALIBRATION_DAYS // 7))))
    q = exact_percentiles(z, [*by, "_week"], "_z", [0.1, 0.9])
    weeks = q.groupBy(*by, "_week").agg(
        F.least(F.max(F.when(F.col("prob") == 0.1, F.col("value"))), F.lit(0.0)).alias("_lo"),
        F.greatest(F.max(F.when(F.col("prob") == 0.9, F.col("value"))), F.lit(0.0)).alias("_hi"))
    return weeks.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("_week", "_lo", "_hi"))).alias("_cal"))


def predict(frame_x: DataFrame, state: DataFrame, keys: list[str], pool_by: list[str] | None = None,
            origin: str = "last_ds") -> DataFrame:
    """Adds yhat and the 80% interval.

    The band of a horizon week comes from ``calibration``, with errors pooled over ``pool_by``. Beyond the last
    week with held-out errors it widens with the square root of the horizon. Only histories that span
    less than five days have no such errors; they get the normal band around their residual scale.
    """
    pool = [*(pool_by or []), "_class"]
    j = frame_x.join(state.select(*keys, "coef", "sigma", F.expr(HISTORY_CLASS)), keys)
    # One row for each calendar day at most and history class.
    j = j.join(F.broadcast(calibration(state, pool_by or [])), pool, "left")
    week = F.greatest(F.ceil(F.datediff("ds", origin) / 7), F.lit(1)).cast("int")
    known = F.filter("_cal", lambda c: c["_week"] <= week)
    band = F.get(known, F.size(known) - 1)
    wider = F.sqrt(week / band["_week"]) * F.col("sigma")
    return (j.withColumn("yhat", dot(F.col("x"), F.col("coef")))
            .withColumn("yhat_lower", F.col("yhat") + F.coalesce(band["_lo"] * wider, -Z80 * F.col("sigma")))
            .withColumn("yhat_upper", F.col("yhat") + F.coalesce(band["_hi"] * wider, Z80 * F.col("sigma")))
            .drop("_class", "_cal"))


def future_days(spans: DataFrame, keys: list[str], horizon: int = HORIZON) -> DataFrame:
    return spans.select(*keys, "last_ds",
                        F.explode(F.sequence(F.date_add("last_ds", 1), F.date_add("last_ds", horizon))).alias("ds"))


def fit_series(hist: DataFrame, keys: list[str] = ["series_id"], penalty: np.ndarray | None = None):
    """Spans and fitted states of every series in ``hist``."""
    spans = spans_of(hist, keys)
    state = fit_states(design(hist, spans, keys), keys, penalties() if penalty is None else penalty)
    return spans, state


def forecast_of(hist: DataFrame, horizon: int = HORIZON) -> tuple[DataFrame, DataFrame]:
    keys = ["series_id"]
    spans, state = fit_series(hist, keys)
    fut = predict(design(future_days(spans, keys, horizon), spans, keys), state, keys)
    return fut.select("series_id", "ds", "yhat", "yhat_lower", "yhat_upper"), state


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Every series 90 days ahead: trend with slope changes, weekly and yearly waves, event effects."""
    days, state = forecast_of(history(spark, folder))
    publish(state, "forecast_states")
    return days


def forecast_components(spark: SparkSession, folder: str) -> DataFrame:
    """Trend, weekly, yearly and event parts of fitted and forecast values; yhat is their sum."""
    keys = ["series_id"]
    hist = history(spark, folder)
    spans, state = fit_series(hist, keys)
    days = spans.select(*keys, F.explode(F.sequence("first_ds", F.date_add("last_ds", HORIZON))).alias("ds"))
    j = design(days, spans, keys).join(state.select(*keys, "coef"), keys)
    parts = {name: dot(F.slice("x", start + 1, n), F.slice("coef", start + 1, n)) for name, (start, n) in GROUPS.items()}
    out = j.select("series_id", "ds", *[v.alias(k) for k, v in parts.items()])
    return out.withColumn("yhat", F.col("trend") + F.col("weekly") + F.col("yearly") + F.col("events"))


# ---------------------------------------------------------------------------------------------
# Saturating growth


def saturating_forecast_of(hist: DataFrame, cap_factor: float = 1.5, horizon: int = HORIZON) -> DataFrame:
    """Logistic trend between floor 0 and cap = 1.5 x the series maximum, plus weekly and yearly waves.

    The logit of the clipped share (y - floor) / (cap - floor) is fitted linearly, then mapped back,
    so trend and yhat always lie between floor and cap.
    """
    keys = ["series_id"]
    bounds = hist.groupBy(*keys).agg((F.max("y") * cap_factor).alias("cap")).withColumn("floor", F.lit(0.0))
    # A series that never rises above the floor has no room to share; it stays at the floor.
    part = F.coalesce(F.try_divide(F.col("y") - F.col("floor"), F.col("cap") - F.col("floor")), F.when(F.col("y").isNotNull(), F.lit(0.0)))
    share = F.least(F.greatest(part, F.lit(1e-3)), F.lit(1 - 1e-3))
    train = hist.join(bounds, keys).withColumn("z", F.log(share / (1 - share)))
    spans = spans_of(train, keys)
    p = 2 + 2 * WEEKLY_ORDER + 2 * YEARLY_ORDER
    penalty = np.array([1e-8, 1e-8] + [(NOISE / SCALES["seasonality"]) ** 2] * (p - 2))
    state = fit_states(design(train, spans, keys, with_trend_breaks=False, with_events=False), keys, penalty, "z",
                       calibrate=False)
    fut = design(future_days(spans, keys, horizon), spans, keys, with_trend_breaks=False, with_events=False)
    j = fut.join(state.select(*keys, "coef"), keys).join(bounds, keys)
    def sig(v: Column) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-v))

    trend_z = dot(F.slice("x", 1, 2), F.slice("coef", 1, 2))
    full_z = dot(F.col("x"), F.col("coef"))
    rng = F.col("cap") - F.col("floor")
    return j.select("series_id", "ds", "cap", "floor", (F.col("floor") + rng * sig(trend_z)).alias("trend"),
                    (F.col("floor") + rng * sig(full_z)).alias("yhat"))


def saturating_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each series forecast with a logistic trend bounded by floor 0 and cap 1.5 x its maximum."""
    return saturating_forecast_of(history(spark, folder))


# ---------------------------------------------------------------------------------------------
# Backtests


def cutoffs_of(hist: DataFrame, horizon: int = HORIZON, period: int = 90, initial: int = 365) -> DataFrame:
    """(series_id, cutoff): last - horizon - period k, for k = 0, 1, ... while >= first + initial."""
    span = hist.groupBy("series_id").agg(F.min("ds").alias("_f"), F.max("ds").alias("_l"))
    room = F.datediff(F.date_sub("_l", horizon), F.date_add("_f", initial))
    ks = F.when(room >= 0, F.sequence(F.lit(0), F.floor(room / period).cast("int"))).otherwise(F.array().cast("array<int>"))
    return span.select("series_id", F.explode(ks).alias("_k"), "_l").select(
        "series_id", F.date_sub("_l", F.lit(horizon) + F.col("_k") * period).alias("cutoff"))


def backtest_of(hist: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Refit at every cutoff on rows up to it; predict the following ``horizon`` days of history."""
    keys = ["series_id", "cutoff"]
    cuts = cutoffs_of(hist, horizon)
    rows = hist.join(cuts, "series_id")
    train = rows.filter(F.col("ds") <= F.col("cutoff"))
    test = rows.filter((F.col("ds") > F.col("cutoff")) & (F.col("ds") <= F.date_add("cutoff", horizon)))
    spans = spans_of(train, keys)
    state = fit_states(design(train, spans, keys), keys, penalties())
    pred = predict(design(test, spans, keys), state, keys, pool_by=["cutoff"], origin="cutoff")
    return pred.select("series_id", "cutoff", "ds", "y", "yhat", "yhat_lower", "yhat_upper",
                       F.datediff("ds", "cutoff").cast("int").alias("horizon_days"))


def demand_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling-origin backtest: refit at each cutoff, predict the next 90 days beside the actuals.

    The rows are stored with their intervals as ``demand_backtest``, their errors by horizon day as ``backtest_accuracy``.
    """
    rows = publish(backtest_of(history(spark, folder)), "demand_backtest")
    publish(accuracy_by_horizon(rows), "backtest_accuracy")
    return rows.select("series_id", "cutoff", "ds", "y", "yhat", "horizon_days")


def accuracy_by_horizon(bt: DataFrame) -> DataFrame:
    """Per horizon day: n, MSE, RMSE, MAE, MAPE and median APE (y not 0), and interval coverage."""
    e = F.col("y") - F.col("yhat")
    ape = F.when(F.col("y") != 0, F.abs(e) / F.abs(F.col("y")))
    base = bt.withColumn("_ape", ape)
    agg = base.groupBy("horizon_days").agg(
        F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"), F.avg("_ape").alias("mape"),
        F.avg(((F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))).cast("double")).alias("coverage"))
    med = exact_percentiles(base, ["horizon_days"], "_ape", [0.5]).select("horizon_days", F.col("value").alias("mdape"))
    return (agg.join(med, "horizon_days", "left")
            .select("horizon_days", "n", "mse", F.sqrt("mse").alias("rmse"), "mae", "mape", "mdape", "coverage"))


def forecast_accuracy_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest errors and interval coverage of the demand forecast by horizon day."""
    return accuracy_by_horizon(backtest_of(history(spark, folder)))


def forecast_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of the 80% intervals in backtests, per horizon week (days 1-7 are week 1)."""
    bt = backtest_of(history(spark, folder))
    inside = ((F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))).cast("double")
    return (bt.groupBy(F.ceil(F.col("horizon_days") / 7).cast("int").alias("horizon_week"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(inside).alias("coverage")))


# ---------------------------------------------------------------------------------------------
# Tuning and updates

CHANGEPOINT_GRID = [0.001, 0.01, 0.1, 0.5]
SEASONALITY_GRID = [0.01, 0.1, 1.0, 10.0]


def tune_of(hist: DataFrame, horizon: int = 30) -> DataFrame:
    """Per series: the (changepoint, seasonality) prior scales with the lowest backtest RMSE.

    Each (series, cutoff) group forms its normal equations once and solves all 16 settings.
    """
    keys = ["series_id", "cutoff"]
    cuts = cutoffs_of(hist, horizon)
    rows = hist.join(cuts, "series_id")
    train = rows.filter(F.col("ds") <= F.col("cutoff")).withColumn("_train", F.lit(True))
    test = (rows.filter((F.col("ds") > F.col("cutoff")) & (F.col("ds") <= F.date_add("cutoff", horizon)))
            .withColumn("_train", F.lit(False)))
    spans = spans_of(train, keys)
    both = design(train.unionByName(test), spans, keys).select(*keys, "x", "y", "_train")
    schema = StructType([StructField("series_id", StringType()), StructField("cutoff", DateType()),
                         StructField("changepoint_prior_scale", DoubleType()),
                         StructField("seasonality_prior_scale", DoubleType()),
                         StructField("sse", DoubleType()), StructField("n", LongType())])

    def evaluate(pdf: pd.DataFrame) -> pd.DataFrame:
        tr, te = pdf[pdf["_train"]], pdf[~pdf["_train"]]
        x, y = design_matrix(list(tr["x"])), tr["y"].to_numpy(float)
        scale = float(np.max(np.abs(y))) if len(y) and np.max(np.abs(y)) > 0 else 1.0
        gram, xty = x.T @ x, x.T @ (y / scale)
        xt, yt = design_matrix(list(te["x"])), te["y"].to_numpy(float)
        out = []
        for cp in CHANGEPOINT_GRID:
            for ss in SEASONALITY_GRID:
                beta = np.linalg.solve(gram + np.diag(penalties(cp, ss)), xty) * scale
                sse = float(((yt - xt @ beta) ** 2).sum()) if len(yt) else 0.0
                out.append((pdf["series_id"].iloc[0], pdf["cutoff"].iloc[0], cp, ss, sse, len(yt)))
        return pd.DataFrame(out, columns=schema.fieldNames())

    scores = both.groupBy(*keys).applyInPandas(evaluate, schema)
    per = (scores.groupBy("series_id", "changepoint_prior_scale", "seasonality_prior_scale")
           .agg(F.sqrt(F.sum("sse") / F.sum("n")).alias("rmse"), F.sum("n").alias("n_test")))
    best = F.min_by(F.struct("changepoint_prior_scale", "seasonality_prior_scale", "rmse"),
                    F.struct("rmse", "changepoint_prior_scale", "seasonality_prior_scale"))
    return per.groupBy("series_id").agg(best.alias("_b"), F.count(F.lit(1)).alias("n_settings")).select(
        "series_id", "_b.changepoint_prior_scale", "_b.seasonality_prior_scale", F.col("_b.rmse").alias("rmse"), "n_settings")


def forecast_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: the best of a 4 x 4 grid of prior scales by 30-day backtest RMSE."""
    return tune_of(history(spark, folder))


def update_states(state: DataFrame, spans: DataFrame, new_rows: DataFrame, keys: list[str],
                  penalty: np.ndarray | None = None) -> DataFrame:
    """Add the new rows' sums to stored states and re-solve, keeping time and y scaling frozen."""
    penalty = penalties() if penalty is None else penalty
    new_x = design(new_rows, spans, keys).select(*keys, "x", "y")
    key_types = {f.name: f.dataType for f in state.schema.fields if f.name in keys}
    schema = _state_schema(keys, key_types)
    p = N_FEATURES

    def update(new: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
        if old.empty:
            return pd.DataFrame(columns=schema.fieldNames())
        o = old.iloc[0]
        scale = float(o["y_scale"])
        gram = np.asarray(o["gram"], dtype=float).reshape(p, p)
        xty = np.asarray(o["xty"], dtype=float)
        yty, n = float(o["yty"]), int(o["n"])
        if not new.empty:
            x = design_matrix(list(new["x"]))
            ys = new["y"].to_numpy(float) / scale
            gram, xty, yty, n = gram + x.T @ x, xty + x.T @ ys, yty + float(ys @ ys), n + len(ys)
        cal = (list(o["cal_h"]) if o["cal_h"] is not None else [], list(o["cal_z"]) if o["cal_z"] is not None else [])
        return pd.DataFrame([_state_row({k: o[k] for k in keys}, gram, xty, yty, n, scale, penalty, cal)])

    return materialize(new_x.groupBy(*keys).cogroup(state.groupBy(*keys)).applyInPandas(update, schema))


def continue_forecast(hist: DataFrame, name: str, horizon: int = HORIZON) -> DataFrame:
    """Forecast every series from its stored fit, brought up to date with the days after that fit.

    The stored table ``name`` holds one fit per series with the last day it covers. Only later days of ``hist`` are
    read into it; series without a fit are fitted from the start. The result is stored as the
    next version, so the next call goes on from there. Time and y scales stay those of a series' first fit, and
    days restated after they were covered aren't read again.
    """
    keys, spark = ["series_id"], hist.sparkSession
    if not is_published(spark, name):
        spans, state = fit_series(hist, keys)
    else:
        stored = published(spark, name)
        known = stored.select(*keys, F.col("last_ds").alias("_covered"))
        later = hist.join(known, keys).filter(F.col("ds") > F.col("_covered")).drop("_covered")
        moved = later.groupBy(*keys).agg(F.max("ds").alias("_last"))
        fits = stored.select(_state_schema(keys, {"series_id": StringType()}).names)
        touched = update_states(fits.join(moved, keys, "left_semi"), stored, later, keys)
        new_spans, new = fit_series(hist.join(known, keys, "left_anti"), keys)
        state = touched.unionByName(fits.join(moved, keys, "left_anti")).unionByName(new)
        spans = stored.join(moved, keys, "left").select(*keys, "first_ds", F.coalesce("_last", "last_ds").alias("last_ds"), "t_scale")
        spans = spans.unionByName(new_spans.select(spans.columns))
    fitted = publish(state.join(spans, keys), name)
    ends = fitted.select(*keys, "first_ds", "last_ds", "t_scale")
    fut = predict(design(future_days(ends, keys, horizon), ends, keys), fitted.drop("first_ds", "last_ds", "t_scale"), keys)
    return fut.select("series_id", "ds", "yhat", "yhat_lower", "yhat_upper")


def incremental_forecast_update(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast 90 days from the fit that the last run over this folder left, updated with the days since."""
    mark = hashlib.md5(folder.rstrip("/").encode()).hexdigest()
    return continue_forecast(history(spark, folder), f"forecast_fits_{mark}")


# ---------------------------------------------------------------------------------------------
# Recursive autoregression


def recursive_forecast_of(hist: DataFrame, length: int = 7, steps: int = 28, ridge: float = 1e-3) -> DataFrame:
    """Per series: AR(length) on min-max scaled history, rolled forward ``steps`` days, unscaled."""
    from quarry.plans.demand import sequence_windows

    keys = ["series_id"]
    rng = hist.groupBy(*keys).agg(F.min("y").alias("_lo"), F.max("y").alias("_hi"), F.max("ds").alias("_last"))
    width = F.when(F.col("_hi") > F.col("_lo"), F.col("_hi") - F.col("_lo")).otherwise(F.lit(1.0))
    scaled = hist.join(rng, keys).withColumn("y", (F.col("y") - F.col("_lo")) / width)
    windows = sequence_windows(scaled, "y", length).join(rng, keys)
    schema = StructType([StructField("series_id", StringType()), StructField("ds", DateType()),
                         StructField("step", IntegerType()), StructField("yhat", DoubleType())])

    def roll(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        x = design_matrix(list(pdf["inputs"]))
        y = pdf["target"].to_numpy(float)
        lo, hi, last = float(pdf["_lo"].iloc[0]), float(pdf["_hi"].iloc[0]), pdf["_last"].iloc[0]
        w = hi - lo if hi > lo else 1.0
        if len(y) == 0:
            return pd.DataFrame(columns=schema.fieldNames())
        a = np.hstack([np.ones((len(y), 1)), x])
        coef = np.linalg.solve(a.T @ a + ridge * np.diag([0.0] + [1.0] * length), a.T @ y)
        window = list(np.append(x[-1][1:], y[-1]))
        out = []
        for s in range(1, steps + 1):
            nxt = float(coef[0] + np.dot(coef[1:], window))
            out.append((pdf["series_id"].iloc[0], last + pd.Timedelta(days=s), s, nxt * w + lo))
            window = window[1:] + [nxt]
        frame = pd.DataFrame(out, columns=schema.fieldNames())
        frame["ds"] = pd.to_datetime(frame["ds"]).dt.date
        return frame

    rolled = windows.select("series_id", "ds", "inputs", "target", "_lo", "_hi", "_last").groupBy(*keys).applyInPandas(roll, schema)
    # Series too short for one window go on at their last value.
    last = hist.groupBy(*keys).agg(F.max("ds").alias("_last"), F.max_by("y", F.when(F.col("y").isNotNull(), F.col("ds"))).alias("yhat"))
    short = last.join(windows.select(*keys).distinct(), keys, "left_anti").withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
    return rolled.union(short.select("series_id", F.date_add("_last", F.col("step")).alias("ds"), "step", F.col("yhat").cast("double")))


def recursive_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Autoregressive 28-day forecast per series from its seven previous values."""
    return recursive_forecast_of(history(spark, folder))
