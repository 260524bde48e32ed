"""City taxi trips: cleaning, profiling and fare models.

``prepared_trips`` applies the fare model's range rules (pickup inside the city box, a plausible
distance, at least one passenger, a positive amount) and adds pickup time features. The profiling
jobs are grouped aggregates; quantiles come from the distributed ``exact_percentiles``; the fits
come from ``least_squares`` (Spark sums the Gram matrix, the driver solves a 3 x 3 system).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.geo import haversine_km
from quarry.functions.hashing import seeded_unit
from quarry.operators.ranking import global_position, top_k_per_group
from quarry.operators.regression import fit_table, least_squares
from quarry.operators.stats import attach_totals, percentile_columns
from quarry.session import publish
from quarry.sources import read_table

# Pickup box of the city and the distance range used to clean trips for the fare model.
LAT_MIN, LAT_MAX = 40.53, 40.88
LON_MIN, LON_MAX = -74.09, -73.72
DIST_MIN, DIST_MAX = 0.25, 31.0


def unique_trips(trips: DataFrame) -> DataFrame:
    """One row per trip_id (repeated rows are exact copies)."""
    return trips.dropDuplicates(["trip_id"])


def prepare_trips(trips: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Range-cleaned trips with month, day of month, weekday (Monday 0) and hour of pickup.

    ``extra`` raw columns are carried along for jobs that need them (no join back to the raw table).
    """
    keep = (F.col("pickupLatitude").between(LAT_MIN, LAT_MAX)
            & F.col("pickupLongitude").between(LON_MIN, LON_MAX)
            & (F.col("tripDistance") >= DIST_MIN) & (F.col("tripDistance") < DIST_MAX)
            & (F.col("passengerCount") > 0) & (F.col("totalAmount") > 0))
    ts = F.col("lpepPickupDatetime")
    # Repeated rows are exact copies, so filtering before de-duplication is equivalent, and it lets
    # the range predicates reach the Parquet scan.
    return (unique_trips(trips.filter(keep))
            .select("trip_id", "vendorID", "passengerCount", "tripDistance", "totalAmount",
                    F.month(ts).alias("month_num"), F.dayofmonth(ts).alias("day_of_month"),
                    F.weekday(ts).alias("day_of_week"), F.hour(ts).alias("hour_of_day"), *extra))


def prepared(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_trips(read_table(spark, folder, "taxi_trips"))


def taxi_trip_preparation(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw trips with the range rules and add pickup time features."""
    trips = prepared(spark, folder)
    return publish(trips, "taxi_trips", ("month_num",)).select(trips.columns)


PROFILE_COLUMNS = ["tripDistance", "fareAmount", "tipAmount", "totalAmount", "passengerCount"]


def column_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: n, mean, sample std, min, exact p25/p50/p75, max (nulls ignored)."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])).alias("x")
    ).select("x.column_name", "x.v")
    moments = long.groupBy("column_name").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    quartiles = percentile_columns(long, ["column_name"], "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(moments, "column_name", "left").join(quartiles, "column_name", "left")
            .select("column_name", F.coalesce("n", F.lit(0)).alias("n"), "mean", "std", "min",
                    "p25", "p50", "p75", "max"))


def taxi_fare_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the amount and distance columns over all unique trips."""
    return column_profile(unique_trips(read_table(spark, folder, "taxi_trips")), PROFILE_COLUMNS)


def equal_width_histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max; the maximum falls in the last bin."""
    spark = df.sparkSession
    x = F.col(column).cast("double")
    vals = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    rng = vals.agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    binned = attach_totals(vals, rng).select(
        F.least(F.coalesce((F.floor(F.try_divide(F.col("x") - F.col("_lo"), width)) + 1).cast("int"),
                           F.lit(bins)), F.lit(bins)).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    frame = attach_totals(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")), rng)
    return (frame.join(counts, "bin", "left")
            .select("bin", (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
                    (F.col("_lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def taxi_fare_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty equal-width bins of the total amount of prepared trips."""
    return equal_width_histogram(prepared(spark, folder), "totalAmount", 20)


def box_stats(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Quartiles, IQR, whiskers at the last values inside 1.5 IQR, and the outlier count per group."""
    v = df.select(*by, F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    q = percentile_columns(v, by, "v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    joined = v.join(F.broadcast(q) if not by else q, by)
    extremes = joined.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < lo_fence) | (F.col("v") > hi_fence)).alias("n_outliers"))
    return (q.join(extremes, by)
            .select(*by, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "n_outliers"))


def taxi_fare_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of the total amount of prepared trips per payment type."""
    trips = prepare_trips(read_table(spark, folder, "taxi_trips"), ("paymentType",))
    return box_stats(trips, "totalAmount", ["paymentType"])


def taxi_pickup_density(spark: SparkSession, folder: str, cells: int = 20) -> DataFrame:
    """Trips and mean amount per cell of a 20 x 20 grid over the pickup box."""
    trips = prepare_trips(read_table(spark, folder, "taxi_trips"), ("pickupLatitude", "pickupLongitude"))
    lat_step = (LAT_MAX - LAT_MIN) / cells
    lon_step = (LON_MAX - LON_MIN) / cells
    lat_cell = F.least(F.floor((F.col("pickupLatitude") - F.lit(LAT_MIN)) / F.lit(lat_step)) + 1, F.lit(cells))
    lon_cell = F.least(F.floor((F.col("pickupLongitude") - F.lit(LON_MIN)) / F.lit(lon_step)) + 1, F.lit(cells))
    return (trips.groupBy(lat_cell.cast("int").alias("lat_cell"), lon_cell.cast("int").alias("lon_cell"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("totalAmount").alias("mean_total")))


def taxi_hourly_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean amount and mean distance by weekday (Monday 0) and pickup hour."""
    return (prepared(spark, folder).groupBy("day_of_week", "hour_of_day")
            .agg(F.count(F.lit(1)).alias("n_trips"), F.avg("totalAmount").alias("mean_total"),
                 F.avg("tripDistance").alias("mean_distance")))


def taxi_trip_great_circle(spark: SparkSession, folder: str) -> DataFrame:
    """Haversine distance between pickup and dropoff beside the metered distance, in km."""
    t = unique_trips(read_table(spark, folder, "taxi_trips"))
    coords = ["pickupLatitude", "pickupLongitude", "dropoffLatitude", "dropoffLongitude"]
    cond = F.lit(True)
    for c in coords:
        cond = cond & F.col(c).isNotNull()
    return t.filter(cond).select(
        "trip_id",
        haversine_km("pickupLatitude", "pickupLongitude", "dropoffLatitude", "dropoffLongitude").alias("great_circle_km"),
        (F.col("tripDistance") * F.lit(1.609344)).alias("metered_km"))


def trim_top_fraction(df: DataFrame, order: list, fraction: float) -> DataFrame:
    """Drop the first floor(n * fraction) rows in ``order`` (by rank, not by threshold)."""
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    ranked = global_position(df, order, "_rank")
    cut = F.floor(F.col("_n") * F.lit(fraction))
    return attach_totals(ranked, n).filter(F.col("_rank") > cut).drop("_rank", "_n")


def taxi_fare_outlier_trim(spark: SparkSession, folder: str) -> DataFrame:
    """All unique trips but the top 1% by total amount (ties by trip_id, larger first)."""
    t = unique_trips(read_table(spark, folder, "taxi_trips")).select("trip_id", "totalAmount")
    return trim_top_fraction(t, [F.col("totalAmount").desc(), F.col("trip_id").desc()], 0.01)


def taxi_monthly_sample(spark: SparkSession, folder: str, per_month: int = 2000, seed: int = 0) -> DataFrame:
    """A repeatable sample: the 2,000 trips with the smallest seeded hash in each pickup month."""
    t = (unique_trips(read_table(spark, folder, "taxi_trips"))
         .select("trip_id", F.month("lpepPickupDatetime").alias("month_num"),
                 seeded_unit("trip_id", seed).alias("u")))
    return top_k_per_group(t, ["month_num"], ["u", "trip_id"], per_month)


def taxi_fare_linear_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares of total amount on distance and passengers, with R squared."""
    fit = least_squares(prepared(spark, folder), ["tripDistance", "passengerCount"], "totalAmount")
    return fit_table(spark, fit)


def taxi_fare_ridge_fit(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Ridge regression (alpha 1, unscaled features, intercept not penalised)."""
    fit = least_squares(prepared(spark, folder), ["tripDistance", "passengerCount"], "totalAmount", alpha)
    return fit_table(spark, fit, with_stats=False)


def hourly_counts(trips: DataFrame) -> DataFrame:
    """Trips per pickup hour 0..23, zero for hours without trips."""
    spark = trips.sparkSession
    hours = spark.range(0, 24).select(F.col("id").cast("int").alias("hour_of_day"))
    counts = trips.groupBy("hour_of_day").agg(F.count(F.lit(1)).alias("n"))
    return hours.join(counts, "hour_of_day", "left").select(
        "hour_of_day", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("y"))


def taxi_hourly_polynomial_fit(spark: SparkSession, folder: str, max_degree: int = 4) -> DataFrame:
    """Polynomials of degree 1..4 in the hour fitted to the trips per hour, with R squared."""
    counts = hourly_counts(prepared(spark, folder))
    powers = counts.select("y", *[F.pow(F.col("hour_of_day").cast("double"), p).alias(f"h{p}")
                                  for p in range(1, max_degree + 1)])
    powers = powers.cache()
    rows = []
    for d in range(1, max_degree + 1):
        fit = least_squares(powers, [f"h{p}" for p in range(1, d + 1)], "y")
        rows.append((d, 0, fit["intercept"], fit["r2"]))
        rows += [(d, p, fit["coefficients"][f"h{p}"], fit["r2"]) for p in range(1, d + 1)]
    powers.unpersist()
    return spark.createDataFrame(rows, "degree int, power int, coefficient double, r2 double")


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the same answers, used by the tests.

PREPARED_SQL = """
WITH t AS (SELECT DISTINCT ON (trip_id) * FROM taxi_trips),
prep AS (
  SELECT trip_id, vendorID, passengerCount, tripDistance, totalAmount,
         CAST(month(lpepPickupDatetime) AS INTEGER) AS month_num,
         CAST(day(lpepPickupDatetime) AS INTEGER) AS day_of_month,
         CAST(isodow(lpepPickupDatetime) - 1 AS INTEGER) AS day_of_week,
         CAST(hour(lpepPickupDatetime) AS INTEGER) AS hour_of_day
  FROM t
  WHERE pickupLatitude BETWEEN 40.53 AND 40.88 AND pickupLongitude BETWEEN -74.09 AND -73.72
    AND tripDistance >= 0.25 AND tripDistance < 31 AND passengerCount > 0 AND totalAmount > 0)
"""

TAXI_TRIP_PREPARATION_SQL = PREPARED_SQL + "SELECT * FROM prep"

TAXI_FARE_PROFILE_SQL = """
WITH t AS (SELECT DISTINCT ON (trip_id) * FROM taxi_trips),
long AS (SELECT unnest(['tripDistance', 'fareAmount', 'tipAmount', 'totalAmount', 'passengerCount']) AS column_name,
                unnest([tripDistance, fareAmount, tipAmount, totalAmount, CAST(passengerCount AS DOUBLE)]) AS v FROM t)
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY column_name
"""

TAXI_FARE_HISTOGRAM_SQL = PREPARED_SQL + """,
r AS (SELECT min(totalAmount) AS lo, max(totalAmount) AS hi, (max(totalAmount) - min(totalAmount)) / 20 AS w FROM prep),
b AS (SELECT least(CAST(floor((totalAmount - lo) / w) AS INTEGER) + 1, 20) AS bin, count(*) AS n FROM prep, r GROUP BY 1)
SELECT CAST(k AS INTEGER) AS bin, lo + (k - 1) * w AS lower, lo + k * w AS upper, coalesce(n, 0) AS n
FROM range(1, 21) AS g(k) CROSS JOIN r LEFT JOIN b ON b.bin = g.k
"""

TAXI_FARE_BOX_STATS_SQL = PREPARED_SQL + """,
j AS (SELECT p.totalAmount AS v, t.paymentType FROM prep p JOIN (SELECT DISTINCT ON (trip_id) trip_id, paymentType FROM taxi_trips) t USING (trip_id)),
q AS (SELECT paymentType, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM j GROUP BY 1)
SELECT q.paymentType, count(*) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       any_value(q3 - q1) AS iqr,
       min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END) AS lower_whisker,
       max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END) AS upper_whisker,
       count_if(v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM j JOIN q USING (paymentType) GROUP BY q.paymentType
"""

TAXI_PICKUP_DENSITY_SQL = PREPARED_SQL + """,
j AS (SELECT p.totalAmount, t.pickupLatitude AS lat, t.pickupLongitude AS lon
      FROM prep p JOIN (SELECT DISTINCT ON (trip_id) * FROM taxi_trips) t USING (trip_id))
SELECT CAST(least(floor((lat - 40.53) / (0.35 / 20)) + 1, 20) AS INTEGER) AS lat_cell,
       CAST(least(floor((lon + 74.09) / (0.37 / 20)) + 1, 20) AS INTEGER) AS lon_cell,
       count(*) AS n, avg(totalAmount) AS mean_total
FROM j GROUP BY 1, 2
"""

TAXI_HOURLY_PATTERN_SQL = PREPARED_SQL + """
SELECT day_of_week, hour_of_day, count(*) AS n_trips, avg(totalAmount) AS mean_total, avg(tripDistance) AS mean_distance
FROM prep GROUP BY 1, 2
"""

TAXI_TRIP_GREAT_CIRCLE_SQL = """
WITH t AS (SELECT DISTINCT ON (trip_id) * FROM taxi_trips
           WHERE pickupLatitude IS NOT NULL AND pickupLongitude IS NOT NULL
             AND dropoffLatitude IS NOT NULL AND dropoffLongitude IS NOT NULL)
SELECT trip_id,
       2 * 6371 * asin(sqrt(least(1, pow(sin(radians(dropoffLatitude - pickupLatitude) / 2), 2)
           + cos(radians(pickupLatitude)) * cos(radians(dropoffLatitude))
             * pow(sin(radians(dropoffLongitude - pickupLongitude) / 2), 2)))) AS great_circle_km,
       tripDistance * 1.609344 AS metered_km
FROM t
"""

TAXI_FARE_OUTLIER_TRIM_SQL = """
WITH t AS (SELECT DISTINCT ON (trip_id) trip_id, totalAmount FROM taxi_trips),
r AS (SELECT *, row_number() OVER (ORDER BY totalAmount DESC, trip_id DESC) AS k, count(*) OVER () AS n FROM t)
SELECT trip_id, totalAmount FROM r WHERE k > floor(n * 0.01)
"""

TAXI_MONTHLY_SAMPLE_SQL = """
WITH t AS (SELECT DISTINCT ON (trip_id) trip_id, CAST(month(lpepPickupDatetime) AS INTEGER) AS month_num,
                  CAST(('0x' || substr(md5('0:' || CAST(trip_id AS VARCHAR)), 1, 8))::BIGINT AS DOUBLE) / 4294967296 AS u
           FROM taxi_trips)
SELECT trip_id, month_num, u FROM t
QUALIFY row_number() OVER (PARTITION BY month_num ORDER BY u, trip_id) <= 2000
"""

_OLS2_SQL = PREPARED_SQL + """,
m AS (SELECT avg(tripDistance) AS mx, avg(CAST(passengerCount AS DOUBLE)) AS mz, avg(totalAmount) AS my, count(*) AS n FROM prep),
s AS (SELECT sum((tripDistance - mx) ^ 2) + {alpha} AS sxx, sum((tripDistance - mx) * (passengerCount - mz)) AS sxz,
             sum((passengerCount - mz) ^ 2) + {alpha} AS szz, sum((tripDistance - mx) * (totalAmount - my)) AS sxy,
             sum((passengerCount - mz) * (totalAmount - my)) AS szy, sum((totalAmount - my) ^ 2) AS syy,
             any_value(mx) AS mx, any_value(mz) AS mz, any_value(my) AS my, any_value(n) AS n FROM prep, m),
b AS (SELECT (szz * sxy - sxz * szy) / (sxx * szz - sxz * sxz) AS b1, (sxx * szy - sxz * sxy) / (sxx * szz - sxz * sxz) AS b2,
             mx, mz, my, n FROM s),
fit AS (SELECT my - b1 * mx - b2 * mz AS b0, b1, b2, n FROM b),
res AS (SELECT 1 - sum((totalAmount - (b0 + b1 * tripDistance + b2 * passengerCount)) ^ 2)
                   / sum((totalAmount - (SELECT my FROM m)) ^ 2) AS r2 FROM prep, fit)
"""

TAXI_FARE_LINEAR_FIT_SQL = _OLS2_SQL.replace("{alpha}", "0") + """
SELECT term, coefficient, n, r2 FROM (
  SELECT 'intercept' AS term, b0 AS coefficient FROM fit UNION ALL SELECT 'tripDistance', b1 FROM fit
  UNION ALL SELECT 'passengerCount', b2 FROM fit), fit, res
"""

TAXI_FARE_RIDGE_FIT_SQL = _OLS2_SQL.replace("{alpha}", "1.0") + """
SELECT 'intercept' AS term, b0 AS coefficient FROM fit UNION ALL SELECT 'tripDistance', b1 FROM fit
UNION ALL SELECT 'passengerCount', b2 FROM fit
"""
