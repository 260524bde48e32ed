"""Daily demand series: merging restated loads, filling prices, windows, trend lines, design frame.

A series is one store-item; the unit of parallelism is the series, and every per-series window or
frame spans a bounded number of days (the calendar span does not grow with the data, the number
of series does). Restated days are merged with one grouped ``max_by`` (map-side partial
aggregation), which is also the merge rule of the incremental upsert.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import publish
from quarry.sources import read_table

SNAPSHOT_COLUMNS = ["series_id", "ds", "y", "price", "on_promo", "loaded_ts", "n_loads"]
# Sales events of the demand calendar: event, dates, and the window in days around each date.
EVENTS = [
    ("spring_fair", ["2022-04-14", "2023-04-06"], -1, 1),
    ("harvest_sale", ["2022-11-25", "2023-11-24"], 0, 2),
    ("winter_eve", ["2022-12-24", "2023-12-24"], -2, 0),
]
WEEKLY_ORDER, WEEKLY_PERIOD = 3, 7.0
YEARLY_ORDER, YEARLY_PERIOD = 10, 365.25
TREND_ORIGIN = "2022-01-01"


def raw_demand(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "demand")


def _load_order() -> Column:
    """Latest load first; among equal loads the larger y, a null y last."""
    return F.struct(F.col("loaded_ts"), F.col("y").isNotNull(), F.col("y"))


def latest_snapshot(raw: DataFrame) -> DataFrame:
    """One row per (series_id, ds): the latest load of the day, and how many loads it had."""
    best = F.max_by(F.struct("y", "price", "on_promo", "loaded_ts"), _load_order())
    per_day = raw.groupBy("series_id", "ds").agg(best.alias("_b"), F.count(F.lit(1)).alias("n_loads"))
    return per_day.select("series_id", "ds", "_b.y", "_b.price", "_b.on_promo", "_b.loaded_ts", "n_loads")


def merge_snapshot(snapshot: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert new raw rows into an existing snapshot; equals ``latest_snapshot`` of all rows together."""
    as_rows = new_rows.select("series_id", "ds", "y", "price", "on_promo", "loaded_ts", F.lit(1).cast("long").alias("n_loads"))
    both = snapshot.select(*SNAPSHOT_COLUMNS).unionByName(as_rows)
    best = F.max_by(F.struct("y", "price", "on_promo", "loaded_ts"), _load_order())
    merged = both.groupBy("series_id", "ds").agg(best.alias("_b"), F.sum("n_loads").alias("n_loads"))
    return merged.select("series_id", "ds", "_b.y", "_b.price", "_b.on_promo", "_b.loaded_ts", "n_loads")


def upsert_snapshot(previous: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Merge ``new_rows`` into the snapshot ``previous`` (None for the first load) and store the result.

    The previous version stays as it is, so repeating an upsert on it gives the same rows.
    """
    merged = latest_snapshot(new_rows) if previous is None else merge_snapshot(previous, new_rows)
    return publish(merged, "demand_snapshot")


def snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return latest_snapshot(raw_demand(spark, folder))


def demand_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Restated daily demand merged so each series and day keeps its latest load."""
    return publish(snapshot(spark, folder), "demand_snapshot")


def series_window() -> Window:
    return Window.partitionBy("series_id").orderBy("ds")


def forward_fill(df: DataFrame, col: str, by: str = "series_id", order: str = "ds") -> Column:
    """The latest non-null value of ``col`` up to and including this row, within ``by``."""
    w = Window.partitionBy(by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(F.col(col), ignorenulls=True).over(w)


def demand_price_forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' last known price carried forward over days without one."""
    snap = snapshot(spark, folder)
    return snap.select("series_id", "ds", forward_fill(snap, "price").alias("price_filled"))


def sequence_windows(df: DataFrame, value: str, length: int = 7) -> DataFrame:
    """(series_id, ds, inputs, target): the previous ``length`` values, oldest first, and this one."""
    w = series_window().rowsBetween(-length, -1)
    rows = df.filter(F.col(value).isNotNull())
    return (rows.select("series_id", "ds", F.collect_list(value).over(w).alias("inputs"), F.col(value).alias("target"))
            .filter(F.size("inputs") == length))


def demand_sequence_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding windows of the seven previous observations per series, with the next as target."""
    return sequence_windows(snapshot(spark, folder), "y", 7)


def trend_lines(df: DataFrame, x: Column, y: str, by: str = "series_id") -> DataFrame:
    """Per group: n, least-squares slope and intercept, and r2 (null when undefined)."""
    data = df.select(by, x.cast("double").alias("_x"), F.col(y).cast("double").alias("_y")).filter(F.col("_y").isNotNull())
    agg = data.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.covar_pop("_x", "_y").alias("_cxy"),
                               F.var_pop("_x").alias("_vx"), F.var_pop("_y").alias("_vy"),
                               F.avg("_x").alias("_mx"), F.avg("_y").alias("_my"))
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.when(ok, F.col("_cxy") / F.col("_vx"))
    r2 = F.when(ok & (F.col("_vy") > 0), F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return agg.select(by, "n", slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept"), r2.alias("r2"))


def demand_trend_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend line per series on days since 2022-01-01."""
    snap = snapshot(spark, folder)
    x = F.datediff(F.col("ds"), F.lit(TREND_ORIGIN).cast("date"))
    return trend_lines(snap, x, "y")


# ---------------------------------------------------------------------------------------------
# Design frame


def calendar_days(spark: SparkSession, events=EVENTS) -> DataFrame:
    """(event, offset, ds): every day inside every event window, from the calendar table."""
    rows = [(name, d, lo, hi) for name, dates, lo, hi in events for d in dates]
    cal = spark.createDataFrame(rows, "event string, day string, lower int, upper int")
    return cal.select("event", F.explode(F.sequence(F.col("lower"), F.col("upper"))).alias("offset"),
                      F.to_date("day").alias("_d")).select("event", "offset", F.date_add("_d", F.col("offset")).alias("ds"))


def fourier(t: Column, period: float, order: int) -> Column:
    """[sin(2 pi k t / P), cos(2 pi k t / P) for k = 1..order], flattened in that order."""
    terms = []
    for k in range(1, order + 1):
        angle = F.lit(2 * math.pi * k / period) * t
        terms += [F.sin(angle), F.cos(angle)]
    return F.array(*terms)


def series_frame(snap: DataFrame, horizon: int = 90) -> DataFrame:
    """Every calendar day of each series from its first day to ``horizon`` days after its last."""
    span = snap.groupBy("series_id").agg(F.min("ds").alias("_first"), F.max("ds").alias("_last"))
    days = span.select("series_id", "_last", F.explode(F.sequence(F.col("_first"), F.date_add("_last", horizon))).alias("ds"))
    return days.join(snap.select("series_id", "ds", "y"), ["series_id", "ds"], "left").withColumn(
        "is_future", F.col("ds") > F.col("_last")).drop("_last")


def design_features(frame: DataFrame, events=EVENTS) -> DataFrame:
    """Adds t (days since 1970), weekly and yearly Fourier arrays and one 0/1 flag per event."""
    spark = frame.sparkSession
    t = F.datediff(F.col("ds"), F.lit("1970-01-01").cast("date"))
    out = frame.withColumn("t", t.cast("int"))
    out = out.withColumn("weekly", fourier(F.col("t").cast("double"), WEEKLY_PERIOD, WEEKLY_ORDER))
    out = out.withColumn("yearly", fourier(F.col("t").cast("double"), YEARLY_PERIOD, YEARLY_ORDER))
    flags = calendar_days(spark, events).select("ds", "event").distinct()
    names = [e[0] for e in events]
    wide = flags.groupBy("ds").agg(*[F.max(F.when(F.col("event") == n, 1)).alias(n) for n in names])
    out = out.join(F.broadcast(wide), "ds", "left")
    return out.withColumns({n: F.coalesce(F.col(n), F.lit(0)).cast("int") for n in names})


def forecast_design_features(spark: SparkSession, folder: str) -> DataFrame:
    """History days and 90 future days per series with Fourier terms and event flags."""
    frame = design_features(series_frame(snapshot(spark, folder)))
    return frame.select("series_id", "ds", "y", "is_future", "t", "weekly", "yearly", *[e[0] for e in EVENTS])


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the same answers, used by the tests.

_SNAP_SQL = """
WITH best AS (
  SELECT series_id, ds, arg_max({'y': y, 'price': price, 'on_promo': on_promo, 'loaded_ts': loaded_ts},
                                (loaded_ts, y IS NOT NULL, y)) AS b, count(*) AS n_loads
  FROM demand GROUP BY series_id, ds),
snap AS (SELECT series_id, ds, b.y AS y, b.price AS price, b.on_promo AS on_promo, b.loaded_ts AS loaded_ts, n_loads FROM best)
"""

DEMAND_LATEST_SNAPSHOT_SQL = _SNAP_SQL + "SELECT * FROM snap"

DEMAND_PRICE_FORWARD_FILL_SQL = _SNAP_SQL + """
SELECT series_id, ds, last_value(price IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ds
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price_filled FROM snap
"""

DEMAND_SEQUENCE_WINDOWS_SQL = _SNAP_SQL + """,
r AS (SELECT series_id, ds, y, list(y) OVER (PARTITION BY series_id ORDER BY ds ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS inputs
      FROM snap WHERE y IS NOT NULL)
SELECT series_id, ds, inputs, y AS target FROM r WHERE len(inputs) = 7
"""

DEMAND_TREND_LINES_SQL = _SNAP_SQL + """,
r AS (SELECT series_id, CAST(ds - DATE '2022-01-01' AS DOUBLE) AS x, y FROM snap WHERE y IS NOT NULL),
a AS (SELECT series_id, count(*) AS n, covar_pop(x, y) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy, avg(x) AS mx, avg(y) AS my
      FROM r GROUP BY series_id)
SELECT series_id, n, CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       my - (CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END) * mx AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM a
"""

_FOURIER_SQL = ", ".join(
    f"sin(2 * pi() * {k} * t / {p}), cos(2 * pi() * {k} * t / {p})" for k, p in [(k, 7.0) for k in range(1, 4)])
_YEARLY_SQL = ", ".join(
    f"sin(2 * pi() * {k} * t / 365.25), cos(2 * pi() * {k} * t / 365.25)" for k in range(1, 11))


def _window_sql(name: str, dates: list[str], lo: int, hi: int) -> str:
    return " OR ".join(f"ds BETWEEN DATE '{d}' + {lo} AND DATE '{d}' + {hi}" for d in dates)


FORECAST_DESIGN_FEATURES_SQL = _SNAP_SQL + f""",
span AS (SELECT series_id, min(ds) AS f, max(ds) AS l FROM snap GROUP BY series_id),
days AS (SELECT series_id, CAST(unnest(generate_series(f, l + 90, INTERVAL 1 DAY)) AS DATE) AS ds, l FROM span),
fr AS (SELECT d.series_id, d.ds, s.y, d.ds > d.l AS is_future, CAST(d.ds - DATE '1970-01-01' AS INTEGER) AS t
       FROM days d LEFT JOIN snap s USING (series_id, ds))
SELECT series_id, ds, y, is_future, t, [{_FOURIER_SQL}] AS weekly, [{_YEARLY_SQL}] AS yearly,
       {', '.join(f"CASE WHEN {_window_sql(n, d, lo, hi)} THEN 1 ELSE 0 END AS {n}" for n, d, lo, hi in EVENTS)}
FROM fr
"""
