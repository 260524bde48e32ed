"""Column profiles computed in one aggregate pass and unpivoted to one row per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _is_float(dtype) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column in table order: type name, position, rows, non-null, null and NaN counts, null share."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}"))
        nan = F.count_if(F.isnan(F.col(f"`{f.name}`"))) if _is_float(f.dataType) else F.lit(0).cast("long")
        aggs.append(nan.alias(f"_nan{i}"))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.lit(i + 1).alias("position"), F.col(f"_nn{i}").alias("n_non_null"),
                              F.col(f"_nan{i}").cast("long").alias("n_nan")) for i, f in enumerate(fields)])
    out = wide.select("_rows", F.explode(rows).alias("c")).select("_rows", "c.*")
    return out.select("column_name", "data_type", "position", F.col("_rows").alias("n_rows"), "n_non_null",
                      (F.col("_rows") - F.col("n_non_null")).alias("n_null"), "n_nan",
                      F.try_divide((F.col("_rows") - F.col("n_non_null")).cast("double"), F.col("_rows")).alias("null_share"))


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: missing values (nulls, plus NaN in floating columns) and their percentage of rows."""
    prof = schema_profile(df)
    n_missing = F.col("n_null") + F.col("n_nan")
    return prof.select("column_name", n_missing.alias("n_null"),
                       F.try_divide(100.0 * n_missing, F.col("n_rows")).alias("null_pct"))
