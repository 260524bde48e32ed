"""Yearly price report: the questions a price table is first asked.

For each calendar year: the highest price and the day it happened, the mean price, the number of
records and the percentage above a threshold. One grouped aggregate with map-side partial
aggregation; the arg-max is ``min_by`` on a struct so ties resolve the same way on any layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import read_table


def yearly_price_report(prices: DataFrame, price: str, date: str, key: str,
                        threshold: float = 200000.0) -> DataFrame:
    """Per year of ``date``: max price and its date (earliest, then smallest key), mean, n, % above."""
    rec = (prices.select(F.col(key).alias("_key"), F.col(price).cast("double").alias("_price"),
                         F.to_date(F.col(date)).alias("_date"))
           .filter(F.col("_price").isNotNull() & F.col("_date").isNotNull()))
    return (rec.groupBy(F.year("_date").cast("int").alias("year"))
            .agg(F.max("_price").alias("max_price"),
                 F.min_by("_date", F.struct(-F.col("_price"), F.col("_date"), F.col("_key")))
                 .alias("max_price_date"),
                 F.avg("_price").alias("mean_price"),
                 F.count(F.lit(1)).alias("n"),
                 (F.lit(100.0) * F.count_if(F.col("_price") > F.lit(threshold)) / F.count(F.lit(1)))
                 .alias("pct_above")))


def stock_yearly_report(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly report over ``orders``: price o_totalprice, date o_orderdate, threshold 200,000."""
    orders = read_table(spark, folder, "orders")
    return yearly_price_report(orders, "o_totalprice", "o_orderdate", "o_orderkey", 200000.0)


STOCK_YEARLY_REPORT_SQL = """
WITH r AS (
  SELECT o_orderkey, o_totalprice AS price, CAST(o_orderdate AS DATE) AS d
  FROM orders WHERE o_totalprice IS NOT NULL AND o_orderdate IS NOT NULL),
best AS (
  SELECT year(d) AS y, d AS max_price_date FROM r
  QUALIFY row_number() OVER (PARTITION BY year(d) ORDER BY price DESC, d, o_orderkey) = 1)
SELECT CAST(year(r.d) AS INTEGER) AS year, max(price) AS max_price,
       any_value(best.max_price_date) AS max_price_date, avg(price) AS mean_price,
       count(*) AS n, 100.0 * count_if(price > 200000) / count(*) AS pct_above
FROM r JOIN best ON year(r.d) = best.y
GROUP BY year(r.d)
"""
