import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import demand as dm
from quarry.plans import forecast as fc


@pytest.fixture(scope="module")
def hist(spark, sf001):
    return fc.history(spark, sf001).cache()


def test_forecast_laws(spark, hist):
    out = fc.forecast_of(hist)[0]
    per = {r.series_id: r["count"] for r in out.groupBy("series_id").count().collect()}
    assert set(per) == {r.series_id for r in hist.select("series_id").distinct().collect()}
    assert set(per.values()) == {90}
    assert out.filter("NOT (yhat_lower <= yhat AND yhat <= yhat_upper)").count() == 0


def test_components_add_up(spark, sf001):
    comp = fc.forecast_components(spark, sf001)
    bad = comp.filter(F.abs(F.col("trend") + F.col("weekly") + F.col("yearly") + F.col("events") - F.col("yhat"))
                      > 1e-9 * F.greatest(F.abs("yhat"), F.lit(1.0)))
    assert bad.count() == 0
    days = {r.ds for r in dm.calendar_days(spark).collect()}
    outside = comp.filter(~F.col("ds").isin(list(days)) & (F.col("events") != 0))
    assert outside.count() == 0


def test_saturating_bounds(spark, sf001):
    out = fc.saturating_forecast(spark, sf001)
    assert out.filter("NOT (floor <= trend AND trend <= cap AND floor <= yhat AND yhat <= cap)").count() == 0
    assert out.count() == 90 * out.select("series_id").distinct().count()


def test_backtest_cutoffs_and_horizons(spark, hist):
    bt = fc.demand_backtest(spark, None) if False else fc.backtest_of(hist)
    spans = {r.series_id: (r.f, r.l) for r in hist.groupBy("series_id").agg(F.min("ds").alias("f"), F.max("ds").alias("l")).collect()}
    import datetime as dt
    for r in bt.select("series_id", "cutoff").distinct().collect():
        f, last = spans[r.series_id]
        k = (last - dt.timedelta(days=90) - r.cutoff).days
        assert k % 90 == 0 and r.cutoff >= f + dt.timedelta(days=365)
    assert bt.filter("horizon_days < 1 OR horizon_days > 90").count() == 0


def test_incremental_update_equals_full_refit(spark, hist):
    keys = ["series_id"]
    last = hist.groupBy(*keys).agg(F.max("ds").alias("_last"))
    marked = hist.join(last, keys).withColumn("_new", F.col("ds") > F.date_sub("_last", 28))
    old = marked.filter(~F.col("_new")).drop("_new", "_last")
    new = marked.filter(F.col("_new")).drop("_new", "_last")
    spans, state = fc.fit_series(old, keys)
    updated = {r.series_id: np.array(r.coef) for r in fc.update_states(state, spans, new, keys).collect()}
    # the same spans and y scale, fitted on all rows at once
    full_x = fc.design(hist, spans, keys).select("series_id", "x", "y").collect()
    scales = {r.series_id: r.y_scale for r in state.collect()}
    for sid, coef in updated.items():
        rows = [r for r in full_x if r.series_id == sid]
        x = np.array([r.x for r in rows])
        ys = np.array([r.y for r in rows]) / scales[sid]
        beta = np.linalg.solve(x.T @ x + np.diag(fc.penalties()), x.T @ ys) * scales[sid]
        assert np.allclose(coef, beta, rtol=1e-6, atol=1e-8)


def test_planted_components_are_recovered(spark):
    # a made-up series for the test: trend, weekly wave, a spring_fair lift and small noise
    rng = np.random.default_rng(3)
    import datetime as dt
    start = dt.date(2022, 1, 1)
    fair = {dt.date(2022, 4, 14) + dt.timedelta(days=o) for o in (-1, 0, 1)} | \
           {dt.date(2023, 4, 6) + dt.timedelta(days=o) for o in (-1, 0, 1)}
    rows = []
    for i in range(730):
        d = start + dt.timedelta(days=i)
        t = (d - dt.date(1970, 1, 1)).days
        y = 100 + 0.05 * i + 6 * math.sin(2 * math.pi * t / 7) + (25 if d in fair else 0) + rng.normal(0, 0.5)
        rows.append(("s1", d, float(y)))
    hist = spark.createDataFrame(rows, "series_id string, ds date, y double")
    spans, state = fc.fit_series(hist)
    j = fc.design(hist, spans, ["series_id"]).join(state.select("series_id", "coef"), "series_id")
    parts = {k: fc.dot(F.slice("x", s + 1, n), F.slice("coef", s + 1, n)) for k, (s, n) in fc.GROUPS.items()}
    comp = {r.ds: r for r in j.select("ds", *[v.alias(k) for k, v in parts.items()]).collect()}
    lifts = [comp[d].events for d in fair]
    assert all(abs(v - 25) < 2.0 for v in lifts)
    weekly = [comp[start + dt.timedelta(days=i)].weekly for i in range(7, 14)]
    assert abs(max(weekly) - min(weekly) - 2 * 6 * math.sin(2 * math.pi * 3 / 7) / math.sin(2 * math.pi * 3 / 7)) < 2.5
    trend = comp[start + dt.timedelta(days=700)].trend - comp[start + dt.timedelta(days=100)].trend
    assert abs(trend - 0.05 * 600) < 3.0


def test_recursive_forecast_shape(spark, hist):
    out = fc.recursive_forecast_of(hist)
    steps = out.groupBy("series_id").agg(F.collect_set("step").alias("s")).collect()
    assert all(sorted(r.s) == list(range(1, 29)) for r in steps)


def test_tuning_picks_from_grid(spark, hist):
    out = fc.tune_of(hist).collect()
    assert out and all(r.changepoint_prior_scale in fc.CHANGEPOINT_GRID and r.seasonality_prior_scale in fc.SEASONALITY_GRID
                       and r.n_settings == 16 for r in out)


def test_interval_coverage_in_backtests(spark, sf001):
    rows = {r.horizon_week: r.coverage for r in fc.forecast_intervals(spark, sf001).collect()}
    assert sorted(rows) == list(range(1, 14))
    assert abs(rows[1] - 0.8) <= 0.1 and all(abs(v - 0.8) <= 0.2 for v in rows.values())


def test_second_run_continues_the_first_runs_fit(spark, hist, monkeypatch):
    cut = hist.agg(F.date_sub(F.max("ds"), 28)).first()[0]
    one = hist.select("series_id").distinct().orderBy("series_id").first()[0]
    fc.continue_forecast(hist.filter((F.col("ds") <= cut) & (F.col("series_id") != one)), "fits_of_two_runs").count()
    fitted = []
    whole = fc.fit_series
    monkeypatch.setattr(fc, "fit_series", lambda rows, keys: fitted.append(rows.select("series_id").distinct().count()) or whole(rows, keys))
    # Covered days are gone from the second run's input, so it can only succeed from the stored fit.
    later = fc.continue_forecast(hist.filter((F.col("ds") > cut) | (F.col("series_id") == one)), "fits_of_two_runs")
    assert fitted == [1]
    spans = fc.spans_of(hist.filter((F.col("ds") <= cut) | (F.col("series_id") == one)), ["series_id"])
    state = fc.fit_states(fc.design(hist, spans, ["series_id"]), ["series_id"], fc.penalties())
    ends = hist.groupBy("series_id").agg(F.max("ds").alias("last_ds"))
    days = fc.design(fc.future_days(ends, ["series_id"]), spans, ["series_id"])
    want = {(r.series_id, r.ds): r.y for r in days.join(state, "series_id").select("series_id", "ds", fc.dot(F.col("x"), F.col("coef")).alias("y")).collect()}
    got = {(r.series_id, r.ds): r.yhat for r in later.collect()}
    scale = max(abs(v) for v in want.values())
    assert got.keys() == want.keys() and max(abs(got[k] - want[k]) for k in want) < 0.02 * scale


def test_intervals_of_short_histories_and_long_horizons(spark):
    # made-up series for the test: a level, a weekly wave and noise over 140 days, of which the last 28 are held back
    import datetime as dt
    rng = np.random.default_rng(1)
    start = dt.date(2023, 3, 1)
    rows = [(f"s{s:02d}", start + dt.timedelta(days=i), float(50 + s + 4 * math.sin(2 * math.pi * i / 7) + rng.normal(0, 2)))
            for s in range(40) for i in range(140)]
    rows += [("one day", start, 5.0)]
    hist = spark.createDataFrame(rows, "series_id string, ds date, y double")
    known = hist.filter(F.col("ds") < start + dt.timedelta(days=112))
    out = fc.forecast_of(known, 200)[0].cache()
    assert out.count() == 41 * 200 and out.filter("yhat_lower <= yhat and yhat <= yhat_upper").count() == 41 * 200
    inside = out.join(hist, ["series_id", "ds"]).agg(F.avg(F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper")).cast("int"))).first()[0]
    assert 0.65 <= inside <= 0.95
    width = {r.ds: r.w for r in out.filter("series_id = 's00'").select("ds", (F.col("yhat_upper") - F.col("yhat_lower")).alias("w")).collect()}
    assert width[start + dt.timedelta(days=311)] > 1.2 * width[start + dt.timedelta(days=201)]


def test_backtest_stores_its_accuracy(spark, sf001):
    from quarry.session import published
    rows = fc.demand_backtest(spark, sf001)
    stored = {r.horizon_days: r for r in published(spark, "backtest_accuracy").collect()}
    plain = rows.filter("horizon_days = 7").toPandas()
    error = plain["y"] - plain["yhat"]
    ape = (error.abs() / plain["y"].abs())[plain["y"] != 0]
    assert sorted(stored) == sorted(r.horizon_days for r in rows.select("horizon_days").distinct().collect())
    seventh = stored[7]
    assert seventh.n == len(plain) and math.isclose(seventh.mse, (error ** 2).mean()) and math.isclose(seventh.rmse ** 2, seventh.mse)
    assert math.isclose(seventh.mae, error.abs().mean()) and math.isclose(seventh.mape, ape.mean()) and math.isclose(seventh.mdape, ape.median())
