"""Scheduled flights: delay rates, the delay model's input table and a column profile.

One-hot levels are the sorted distinct airport codes. They are numbered with ``global_position``
(no single task sees the codes) and joined back; the level count is attached from a one-row
aggregate, so the feature width never passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.profile import schema_profile
from quarry.operators.ranking import global_position
from quarry.operators.stats import attach_totals
from quarry.sources import read_table


def flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flights")


def dep_hour() -> F.Column:
    return F.floor(F.col("CRS_DEP_TIME") / 100).cast("int")


def level_index(df: DataFrame, column: str) -> DataFrame:
    """(value, idx 0-based in sorted order) for each distinct non-null value, plus ``_n_levels``."""
    levels = df.select(F.col(column).alias("value")).filter(F.col("value").isNotNull()).distinct()
    ranked = global_position(levels, ["value"], "_p").select("value", (F.col("_p") - 1).cast("int").alias("idx"))
    return attach_totals(ranked, levels.agg(F.count(F.lit(1)).cast("int").alias("_n_levels")))


def one_hot_array(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``: an int array with one 0/1 entry per sorted level of ``column``, all levels kept."""
    idx = level_index(df, column).withColumnRenamed("value", column)
    # Every row gets an entry per level, so the levels are few enough to broadcast; rows of a busy level stay spread.
    joined = df.join(F.broadcast(idx), column, "left")
    vec = F.transform(F.sequence(F.lit(0), F.col("_n_levels") - 1),
                      lambda i: F.when(i == F.col("idx"), F.lit(1)).otherwise(F.lit(0)))
    return joined.withColumn(out, vec).drop("idx", "_n_levels")


def encode_flights(df: DataFrame) -> DataFrame:
    base = df.select("flight_id", "MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK", dep_hour().alias("dep_hour"),
                     F.coalesce(F.col("ARR_DEL15"), F.lit(1.0)).alias("label"), "ORIGIN", "DEST")
    enc = one_hot_array(one_hot_array(base, "ORIGIN", "origin_onehot"), "DEST", "dest_onehot")
    return enc.select("flight_id", "MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK", "dep_hour", "label",
                      "origin_onehot", "dest_onehot")


def flight_feature_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Departure hour, label (missing counted as delayed) and full one-hot origin and destination."""
    return encode_flights(flights(spark, folder))


def flight_delay_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of delayed arrivals per origin and scheduled departure hour."""
    return (flights(spark, folder).groupBy("ORIGIN", dep_hour().alias("dep_hour"))
            .agg(F.count(F.lit(1)).alias("n_flights"), F.count("ARR_DEL15").alias("n_known"),
                 F.count_if(F.col("ARR_DEL15") == 1).alias("n_delayed"))
            .withColumn("delay_rate", F.try_divide(F.col("n_delayed").cast("double"), F.col("n_known"))))


def flight_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of flights: type, position, rows, non-null, null and NaN counts, null share."""
    return schema_profile(flights(spark, folder))


FLIGHT_DELAY_RATES_SQL = """
SELECT ORIGIN, CAST(floor(CRS_DEP_TIME / 100) AS INTEGER) AS dep_hour, count(*) AS n_flights,
       count(ARR_DEL15) AS n_known, count_if(ARR_DEL15 = 1) AS n_delayed,
       CASE WHEN count(ARR_DEL15) > 0 THEN count_if(ARR_DEL15 = 1) / count(ARR_DEL15) END AS delay_rate
FROM flights GROUP BY 1, 2
"""

FLIGHT_FEATURE_ENCODING_SQL = """
WITH o AS (SELECT list(DISTINCT ORIGIN ORDER BY ORIGIN) AS lv FROM flights WHERE ORIGIN IS NOT NULL),
d AS (SELECT list(DISTINCT DEST ORDER BY DEST) AS lv FROM flights WHERE DEST IS NOT NULL)
SELECT flight_id, MONTH, DAY_OF_MONTH, DAY_OF_WEEK, CAST(floor(CRS_DEP_TIME / 100) AS INTEGER) AS dep_hour,
       coalesce(ARR_DEL15, 1.0) AS label,
       [CASE WHEN x = ORIGIN THEN 1 ELSE 0 END FOR x IN o.lv] AS origin_onehot,
       [CASE WHEN x = DEST THEN 1 ELSE 0 END FOR x IN d.lv] AS dest_onehot
FROM flights, o, d
"""

# flights columns in table order with their Spark type names
FLIGHT_COLUMNS = [('flight_id', 'bigint'), ('YEAR', 'int'), ('MONTH', 'int'), ('DAY_OF_MONTH', 'int'), ('DAY_OF_WEEK', 'int'), ('OP_CARRIER', 'string'), ('ORIGIN', 'string'), ('DEST', 'string'), ('CRS_DEP_TIME', 'int'), ('DEP_DEL15', 'double'), ('CRS_ARR_TIME', 'int'), ('ARR_DEL15', 'double'), ('CANCELLED', 'double'), ('DIVERTED', 'double')]

FLIGHT_SCHEMA_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, {i + 1} AS position, count(*) AS n_rows, "
    f"count({c}) AS n_non_null, count(*) - count({c}) AS n_null, "
    f"CAST({'count_if(isnan(' + c + '))' if t == 'double' else '0'} AS BIGINT) AS n_nan, "
    f"(count(*) - count({c})) / count(*) AS null_share FROM flights"
    for i, (c, t) in enumerate(FLIGHT_COLUMNS))
