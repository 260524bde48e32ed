"""Forecast variants: planted effects must come back, and every series gets its days."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quarry.plans import demand as dm
from quarry.plans import forecast_effects as fe

SHIFT = 40.0


@pytest.fixture(scope="module")
def hist(spark, sf001):
    return fe.promotion_history(spark, sf001).cache()


@pytest.fixture(scope="module")
def long_series(hist):
    """Series with two years of history; the laws of planted effects hold for these."""
    spans = hist.groupBy("series_id").agg(F.datediff(F.max("ds"), F.min("ds")).alias("days"))
    ids = {r.series_id for r in spans.filter("days >= 700").collect()}
    assert ids
    return ids


def by_series(df, value):
    return {r["series_id"]: r[value] for r in df.collect()}


def test_promotion_effect_is_recovered(spark, hist, long_series):
    raised = hist.withColumn("y", F.col("y") + F.when(F.col("on_promo"), SHIFT).otherwise(0.0))
    event_days = [r.ds for r in dm.calendar_days(spark).collect()]
    events = hist.withColumn("y", F.col("y") + F.when(F.col("ds").isin(event_days), SHIFT).otherwise(0.0))
    before, after, apart = (by_series(fe.promotion_lift(h), "mean_lift") for h in (hist, raised, events))
    for s in long_series:
        assert abs(after[s] - before[s] - SHIFT) < 0.05 * SHIFT
        assert abs(apart[s] - before[s]) < 0.05 * SHIFT
    old, new = fe.promotion_scenarios(hist), fe.promotion_scenarios(raised)
    both = old.join(new.withColumnsRenamed({"yhat_with": "w", "yhat_without": "o"}), ["series_id", "ds"])
    assert both.count() == 90 * len(before)
    moved = both.filter(F.col("series_id").isin(list(long_series))).agg(
        F.max(F.abs(F.col("o") - F.col("yhat_without"))), F.max(F.abs(F.col("w") - F.col("yhat_with") - SHIFT))).first()
    assert max(moved) < 0.05 * SHIFT


def test_no_promotion_effect_without_comparison(spark):
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    rows = [(s, d, 10.0, p) for s, p in (("always", True), ("never", False)) for d in days]
    df = spark.createDataFrame(rows, "series_id string, ds date, y double, on_promo boolean")
    out = fe.promotion_scenarios(df)
    assert out.filter("yhat_with is null and abs(yhat_without - 10) < 1").count() == 180
    assert {(r.series_id, r.n_promo_days, r.mean_lift) for r in fe.promotion_lift(df).collect()} == {("always", 60, None), ("never", 0, None)}


def test_weekday_pattern_in_season_only(hist, long_series):
    pattern = [3.0, -1.0, 4.0, -6.0, 5.0, -9.0, 4.0]
    amount = F.element_at(F.array(*[F.lit(v * 5) for v in pattern]), F.dayofweek("ds"))
    old = fe.season_weekdays(hist)
    new = fe.season_weekdays(hist.withColumn("y", F.col("y") + F.when(F.month("ds").isin(9, 10, 11, 12, 1), amount).otherwise(0.0)))
    both = old.join(new.select("series_id", "ds", F.col("weekly_in_season").alias("i"), F.col("weekly_off_season").alias("o")), ["series_id", "ds"])
    both = both.filter(F.col("series_id").isin(list(long_series)))
    gap = F.abs(F.col("i") - F.col("weekly_in_season") - F.when(F.col("in_season"), amount).otherwise(0.0))
    worst = both.agg(F.max(gap), F.max(F.abs(F.col("o") - F.col("weekly_off_season")))).first()
    assert max(worst) < 0.05 * 45
    assert old.filter("(in_season and weekly_off_season != 0) or (not in_season and weekly_in_season != 0)").count() == 0


def test_slope_change_at_a_date(hist, long_series):
    later = F.greatest(F.datediff("ds", F.lit(fe.SLOPE_CHANGE_DATE).cast("date")), F.lit(0))
    old = {r.series_id: r for r in fe.slope_changes(hist).collect()}
    new = {r.series_id: r for r in fe.slope_changes(hist.withColumn("y", F.col("y") + 0.5 * later)).collect()}
    for s in long_series:
        assert abs(new[s].slope_change - old[s].slope_change - 0.5) < 0.025
        assert abs(new[s].slope_before - old[s].slope_before) < 0.025
        assert abs(old[s].slope_before + old[s].slope_change - old[s].slope_after) < 1e-9
    early = fe.slope_changes(hist.filter("ds < '2022-12-01'")).collect()
    assert early and all(r.slope_before is None and r.slope_after is None and r.slope_change is None for r in early)


def test_effects_scale_with_the_trend(spark, hist):
    def value(i):
        return (100 + 0.5 * i) * (1 + 0.3 * math.sin(2 * math.pi * i / 7))

    days = [(("line"), dt.date(2022, 1, 1) + dt.timedelta(days=i), value(i)) for i in range(730)]
    zeros = [("zero", d, 0.0) for _, d, _ in days[:30]]
    out = fe.trend_scaled(spark.createDataFrame(days + zeros, "series_id string, ds date, y double")).collect()
    assert len(out) == 180
    for r in out:
        truth = value((r.ds - dt.date(2022, 1, 1)).days) if r.series_id == "line" else 0.0
        assert abs(r.yhat - truth) <= 0.05 * truth + 1e-9
    old = fe.trend_scaled(hist)
    new = fe.trend_scaled(hist.withColumn("y", F.col("y") * 7)).select("series_id", "ds", F.col("yhat").alias("z"), F.col("weekly").alias("w"))
    both = old.join(new, ["series_id", "ds"])
    assert both.filter("abs(z - 7 * yhat) > 0.01 * abs(z) + 1e-6 or abs(w - weekly) > 0.01").count() == 0


def test_monthly_orders_continue_a_scaled_wave(spark):
    def value(m):
        return (1000 + 20 * m) * (1 + 0.3 * math.sin(2 * math.pi * m / 12))

    months = [dt.date(2015 + m // 12, m % 12 + 1, 28) for m in range(72)]
    rows = [("1-URGENT", d, value(m)) for m, d in enumerate(months)] + [("5-LOW", dt.date(2021, 1, 3), 9.0), (None, None, 1.0)]
    orders = spark.createDataFrame(rows, "o_orderpriority string, o_orderdate date, o_totalprice double")
    out = fe.monthly_orders(orders).orderBy("month").collect()
    # January 2021 isn't full and holds all that the low priority has
    assert len(out) == 120 and out[0].month == dt.date(2021, 1, 1)
    for m, r in enumerate(out[:12], start=72):
        assert abs(r.yhat - value(m)) < 0.1 * value(m)


def test_late_flights_follow_the_hours_of_operation(spark, sf001):
    def late(hour):
        return round(20 + 15 * math.sin(2 * math.pi * hour / 24))

    rows = [(2023, 5, d, h * 100 + 5, "AAA", None if i % 2 else 1.0) for d in range(1, 31) for h in range(6, 22) for i in range(late(h))]
    rows += [(2023, 2, 30, 900, "AAA", 1.0), (2023, 5, 3, 2400, "AAA", 1.0)]
    df = spark.createDataFrame(rows, "YEAR int, MONTH int, DAY_OF_MONTH int, CRS_DEP_TIME int, ORIGIN string, ARR_DEL15 double")
    out = fe.late_flights_by_hour(df).collect()
    assert len(out) == 12 * 16 + 6 and min(r.ts for r in out) == dt.datetime(2023, 5, 31, 6)
    assert max(abs(r.yhat - late(r.ts.hour)) for r in out) < 3.5
    assert fe.hourly_delay_forecast(spark, sf001).filter("yhat is null or yhat < 0").count() == 0
