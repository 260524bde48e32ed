"""Demand forecasts with promotions, seasonal weekday patterns, a dated slope change or effects that scale with the trend.

The daily jobs take the design rows of ``quarry.plans.forecast`` (trend, weekly and yearly waves,
event days) and add, split or replace columns of them. The monthly and hourly jobs build their own
rows on other calendars. Each series is one group of at most one row per day, hour or month, so its
size follows the calendar, not the data; a group returns its coefficients only, and predictions are
dot products in Spark.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from quarry.operators.ridge import design_matrix, solve
from quarry.plans.demand import fourier, snapshot
from quarry.plans.flights import dep_hour, flights
from quarry.plans.forecast import GROUPS, HORIZON, N_FEATURES, N_TREND, design, dot, future_days, history, penalties, spans_of
from quarry.sources import read_table

KEYS = ["series_id"]
IN_SEASON_MONTHS = [9, 10, 11, 12, 1]
SLOPE_CHANGE_DATE = "2023-01-01"
FREE = 1e-8  # ridge penalty of a term that is to follow the data
LOOSE = 1e-4  # ridge penalty of seasonal, event and promotion effects


def fit_groups(train: DataFrame, keys: list[str], fit: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """One row per group of ``keys``: ``coef``, what ``fit`` makes of its design rows ``x`` and values ``y``."""
    schema = StructType([f for f in train.schema.fields if f.name in keys] + [StructField("coef", ArrayType(DoubleType()))])

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        coef = fit(design_matrix(list(rows["x"])), rows["y"].to_numpy(float))
        return pd.DataFrame([{**{k: rows[k].iloc[0] for k in keys}, "coef": coef.tolist()}])[schema.fieldNames()]

    return train.select(*keys, "x", "y").groupBy(*keys).applyInPandas(run, schema)


def additive(penalty: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Penalised least squares on all columns."""
    return lambda x, y: solve(x.T @ x, x.T @ y, penalty)


def scaling(n_trend: int, penalty: np.ndarray, steps: int = 100) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """y = trend * (1 + shares): the first ``n_trend`` columns make the trend, the others the shares.

    With either part fixed the other is a linear fit, so the two are solved in turn, starting from the
    trend of the additive fit, until the trend stands still.
    """
    def fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        unit = np.abs(y).max() or 1.0
        y, base, effects = y / unit, x[:, :n_trend], x[:, n_trend:]
        trend = solve(x.T @ x, x.T @ y, penalty)[:n_trend]
        for _ in range(steps):
            level = base @ trend
            scaled = effects * level[:, None]
            shares = solve(scaled.T @ scaled, scaled.T @ (y - level), penalty[n_trend:])
            raised = base * (1 + effects @ shares)[:, None]
            before, trend = trend, solve(raised.T @ raised, raised.T @ y, penalty[:n_trend])
            if np.abs(trend - before).max() < 1e-9:
                break
        return np.concatenate([trend * unit, shares])
    return fit


def part(name: str, of: str = "x") -> Column:
    """The columns of one group of terms (trend, weekly, yearly, events)."""
    start, size = GROUPS[name]
    return F.slice(of, start + 1, size)


# ---------------------------------------------------------------------------------------------
# Promotions


def promotion_history(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot(spark, folder).filter(F.col("y").isNotNull()).select("series_id", "ds", "y", "on_promo")


def _on_promo() -> Column:
    return F.coalesce(F.col("on_promo"), F.lit(False))


def promotion_fit(hist: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(spans, design rows, fits): the usual terms plus one promotion effect, the last coefficient.

    ``comparable`` tells whether a series has days with and without promotion; only then its effect is known.
    """
    spans = spans_of(hist, KEYS)
    rows = design(hist, spans, KEYS).withColumn("x", F.concat("x", F.array(_on_promo().cast("double"))))
    fits = fit_groups(rows, KEYS, additive(np.append(penalties(), LOOSE)))
    days = hist.groupBy(*KEYS).agg((F.bool_or(_on_promo()) & ~F.bool_and(_on_promo())).alias("comparable"))
    coefs = fits.join(days, KEYS).select(*KEYS, "comparable", F.slice("coef", 1, N_FEATURES).alias("coef"),
                                         F.element_at("coef", -1).alias("lift"))
    return spans, rows, coefs


def promotion_scenarios(hist: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Every coming day of each series as it would sell without and with a promotion."""
    spans, _, coefs = promotion_fit(hist)
    days = design(future_days(spans, KEYS, horizon), spans, KEYS).join(coefs, KEYS)
    days = days.withColumn("yhat_without", dot(F.col("x"), F.col("coef")))
    return days.select("series_id", "ds", "yhat_without", F.when(F.col("comparable"), F.col("yhat_without") + F.col("lift")).alias("yhat_with"))


def promotion_scenario_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """What each demand series would sell on the next 90 days, with and without a promotion."""
    return promotion_scenarios(promotion_history(spark, folder))


def promotion_lift(hist: DataFrame) -> DataFrame:
    """Mean of sales above the baseline on promotion days; event effects belong to the baseline."""
    _, rows, coefs = promotion_fit(hist)
    above = F.col("y") - dot(F.slice("x", 1, N_FEATURES), F.col("coef"))
    return (rows.join(coefs, KEYS).groupBy(*KEYS)
            .agg(F.count_if(_on_promo()).alias("n_promo_days"),
                 F.avg(F.when(_on_promo() & F.col("comparable"), above)).alias("mean_lift")))


def demand_promo_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Mean lift in sales on promotion days per demand series, kept apart from event effects."""
    return promotion_lift(promotion_history(spark, folder))


# ---------------------------------------------------------------------------------------------
# Weekly patterns by season


def season_weekdays(hist: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast with one weekly pattern for days in season and another for the rest."""
    spans = spans_of(hist, KEYS)
    weekly = GROUPS["weekly"][1]

    def rows(days: DataFrame) -> DataFrame:
        split = design(days, spans, KEYS).withColumn("in_season", F.month("ds").isin(IN_SEASON_MONTHS))
        inside = F.col("in_season").cast("double")
        return split.withColumn("x", F.concat(part("trend"), F.transform(part("weekly"), lambda v: v * inside),
                                              F.transform(part("weekly"), lambda v: v * (1 - inside)), part("yearly"), part("events")))

    shared = penalties()
    penalty = np.concatenate([shared[:N_TREND], np.full(2 * weekly, LOOSE), shared[N_TREND + weekly:]])
    days = rows(future_days(spans, KEYS, horizon)).join(fit_groups(rows(hist), KEYS, additive(penalty)), KEYS)

    def wave(start: int) -> Column:
        return dot(F.slice("x", start + 1, weekly), F.slice("coef", start + 1, weekly))

    return days.select("series_id", "ds", "in_season", wave(N_TREND).alias("weekly_in_season"),
                       wave(N_TREND + weekly).alias("weekly_off_season"), dot(F.col("x"), F.col("coef")).alias("yhat"))


def season_weekday_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """90 days ahead with separate weekday patterns for September to January and for the other months."""
    return season_weekdays(history(spark, folder))


# ---------------------------------------------------------------------------------------------
# Slope change at a given date


def slope_changes(hist: DataFrame, date: str = SLOPE_CHANGE_DATE) -> DataFrame:
    """Slope of the trend per day before and after ``date``, where alone it may change.

    Null for a series without history on either side of the date.
    """
    day = F.lit(date).cast("date")
    years = F.datediff("ds", day) / 365.25
    rows = design(hist, spans_of(hist, KEYS), KEYS, with_trend_breaks=False)
    rows = rows.withColumn("x", F.concat(F.array(F.lit(1.0), years, F.greatest(years, F.lit(0.0))), F.slice("x", 3, N_FEATURES - N_TREND)))
    fits = fit_groups(rows, KEYS, additive(np.array([FREE] * 3 + [LOOSE] * (N_FEATURES - N_TREND))))
    sides = hist.groupBy(*KEYS).agg(((F.min("ds") < day) & (F.max("ds") > day)).alias("both"))

    def slope(k: int) -> Column:
        return F.when(F.col("both"), F.element_at("coef", k) / 365.25)

    return fits.join(sides, KEYS).select("series_id", slope(2).alias("slope_before"), (slope(2) + slope(3)).alias("slope_after"),
                                         slope(3).alias("slope_change"))


def slope_change_at_date(spark: SparkSession, folder: str) -> DataFrame:
    """How much each demand series' trend changed at the start of 2023, apart from seasonality and events."""
    return slope_changes(history(spark, folder))


# ---------------------------------------------------------------------------------------------
# Effects that scale with the trend


def trend_scaled(hist: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast whose weekly, yearly and event effects are shares of the trend."""
    spans = spans_of(hist, KEYS)
    fits = fit_groups(design(hist, spans, KEYS), KEYS, scaling(N_TREND, penalties()))
    days = design(future_days(spans, KEYS, horizon), spans, KEYS).join(fits, KEYS)
    parts = days.select("series_id", "ds", *[dot(part(name), part(name, "coef")).alias(name) for name in GROUPS])
    return parts.withColumn("yhat", F.col("trend") * (1 + F.col("weekly") + F.col("yearly") + F.col("events")))


def trend_scaled_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """90 days ahead with seasonality and event effects that grow and shrink with the trend."""
    return trend_scaled(history(spark, folder))


MONTHLY_WAVES = 3


def monthly_orders(orders: DataFrame, horizon: int = 120) -> DataFrame:
    """Monthly order value per priority, ``horizon`` months past the last full month.

    A month is full when it has an order on its last day or a later month has orders. The trend is a
    straight line and the yearly wave a share of it.
    """
    known = orders.dropna(subset=["o_orderpriority", "o_orderdate", "o_totalprice"]).select(
        "o_orderpriority", F.col("o_orderdate").cast("date").alias("day"), F.col("o_totalprice").cast("double").alias("y"))
    latest = F.max("day")
    full = known.agg(F.when(latest == F.last_day(latest), F.trunc(latest, "month"))
                     .otherwise(F.add_months(F.trunc(latest, "month"), -1)).alias("last"))
    month = F.trunc("day", "month").alias("month")
    sums = known.groupBy("o_orderpriority", month).agg(F.sum("y").alias("y"))
    # one row joins the few monthly sums
    sums = sums.join(F.broadcast(full), F.col("month") <= F.col("last"))
    spans = sums.groupBy("o_orderpriority").agg(F.min("month").alias("first"), F.max("last").alias("last"))
    every = F.expr("INTERVAL 1 MONTH")
    days = spans.select("*", F.explode(F.sequence("first", F.add_months("last", horizon), every)).alias("month"))
    step = F.months_between("month", "first")
    calendar = F.month("month").cast("double")
    days = days.withColumn("x", F.concat(F.array(F.lit(1.0), step / F.greatest(F.months_between("last", "first"), F.lit(1.0))),
                                         fourier(calendar, 12.0, MONTHLY_WAVES)))
    train = (days.filter(F.col("month") <= F.col("last")).join(sums.drop("last"), ["o_orderpriority", "month"], "left")
             .withColumn("y", F.coalesce("y", F.lit(0.0))))
    # A slope seen over a few months only is held back, as it would be drawn out over years.
    fits = fit_groups(train, ["o_orderpriority"], scaling(2, np.array([FREE, 1e-2] + [LOOSE] * (2 * MONTHLY_WAVES))))
    ahead = days.filter(F.col("month") > F.col("last")).join(fits, "o_orderpriority")
    waves = 2 * MONTHLY_WAVES
    return ahead.select("o_orderpriority", "month", dot(F.slice("x", 1, 2), F.slice("coef", 1, 2)).alias("trend"),
                        dot(F.slice("x", 3, waves), F.slice("coef", 3, waves)).alias("yearly")).withColumn(
                            "yhat", F.col("trend") * (1 + F.col("yearly")))


def monthly_order_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Order value per priority and month for ten years ahead, with a yearly wave that scales with the trend."""
    return monthly_orders(read_table(spark, folder, "orders"))


# ---------------------------------------------------------------------------------------------
# Hours of operation

DAILY_WAVES, WEEKDAY_WAVES = 4, 3


def late_flights_by_hour(rows: DataFrame, horizon: int = 300) -> DataFrame:
    """Late flights per origin and hour for ``horizon`` hours after its last day, at hours it operates.

    A flight without a known arrival counts as late. Hours of operation without late flights count as 0;
    flights with an impossible date or hour are left out.
    """
    day = F.try_make_timestamp_ntz("YEAR", "MONTH", "DAY_OF_MONTH", F.lit(0), F.lit(0), F.lit(0)).alias("day")
    counts = (rows.select("ORIGIN", day, dep_hour().alias("hour"), F.coalesce(F.col("ARR_DEL15") == 1, F.lit(True)).alias("late"))
              .filter("day is not null and hour between 0 and 23")
              .groupBy("ORIGIN", "day", "hour").agg(F.count_if("late").cast("double").alias("late")))
    spans = counts.groupBy("ORIGIN").agg(F.min("day").alias("first"), F.max("day").alias("last"), F.collect_set("hour").alias("hours"))
    after = F.ceil(F.lit(horizon / 24)).cast("int")
    grid = (spans.select("*", F.explode(F.sequence(F.to_date("first"), F.date_add(F.to_date("last"), after))).alias("date"))
            .select("*", F.explode("hours").alias("hour"))
            .withColumn("day", F.col("date").cast("timestamp_ntz")))
    # hours since midnight after the last day; those before it are history
    ahead = (F.datediff("date", F.to_date("last")) - 1) * 24 + F.col("hour")
    clock = F.datediff("date", F.lit("1970-01-01").cast("date")) * 24.0 + F.col("hour")
    grid = grid.withColumn("ahead", ahead).filter(F.col("ahead") < horizon).withColumn("x", F.concat(
        F.array(F.lit(1.0), F.datediff("date", F.to_date("first")) / (F.datediff("last", "first") + 1)),
        fourier(clock, 24.0, DAILY_WAVES), fourier(clock, 168.0, WEEKDAY_WAVES)))
    train = (grid.filter("ahead < 0").join(counts, ["ORIGIN", "day", "hour"], "left")
             .withColumn("y", F.coalesce("late", F.lit(0.0))))
    # A slope seen over a few days only is held back.
    fits = fit_groups(train, ["ORIGIN"], additive(np.array([FREE, 1.0] + [1e-2] * (2 * (DAILY_WAVES + WEEKDAY_WAVES)))))
    return grid.filter("ahead >= 0").join(fits, "ORIGIN").select(
        "ORIGIN", (F.col("day") + F.make_dt_interval(hours=F.col("hour"))).alias("ts"),
        F.greatest(dot(F.col("x"), F.col("coef")), F.lit(0.0)).alias("yhat"))


def hourly_delay_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Late flights per origin and hour of operation for the next 300 hours."""
    return late_flights_by_hour(flights(spark, folder))
