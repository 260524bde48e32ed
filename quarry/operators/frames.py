"""General DataFrame operators: projection, filters, lookups, aggregates, windows, sampling, reshaping.

Each operator is a short composition of DataFrame calls, so Catalyst sees one declarative plan:
filters and projections reach the scan, aggregates combine map-side, and joins are planned by size
(small dimension tables are broadcast by adaptive execution after their size is measured).
Order-dependent operators always take an explicit order with a unique tie-break.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quarry.functions.hashing import seeded_unit
from quarry.operators.ranking import global_position, top_k_per_group
from quarry.operators.stats import attach_totals, exact_percentiles, percentile_columns

# ---------------------------------------------------------------------------------------------
# Projections, filters and predicates


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            rename: dict[str, str] | None = None) -> DataFrame:
    """Select ``keep`` (all when None), drop ``drop``, then rename."""
    out = df.select(*[F.col(f"`{c}`") for c in keep]) if keep is not None else df
    out = out.drop(*drop)
    return out.withColumnsRenamed(rename) if rename else out


def derive(df: DataFrame, exprs: dict[str, Column | str]) -> DataFrame:
    """Add or replace columns from Column or SQL expressions (write divisions that may meet a zero as try_divide)."""
    return df.withColumns({k: (F.expr(v) if isinstance(v, str) else v) for k, v in exprs.items()})


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    return df.filter(F.expr(predicate) if isinstance(predicate, str) else predicate)


def filter_ranges(df: DataFrame, bounds: dict[str, tuple]) -> DataFrame:
    """Keep rows inside every bound: ``{col: (low, high, closed_low, closed_high)}``; None is open-ended."""
    cond = F.lit(True)
    for col, (lo, hi, lo_closed, hi_closed) in bounds.items():
        c = F.col(col)
        if lo is not None:
            cond = cond & ((c >= lo) if lo_closed else (c > lo))
        if hi is not None:
            cond = cond & ((c <= hi) if hi_closed else (c < hi))
    return df.filter(cond)


def select_by_type(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """Numeric or non-numeric columns."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    cols = numeric if kind == "numeric" else [c for c in df.columns if c not in numeric]
    return df.select(*[F.col(f"`{c}`") for c in cols])


def rows_with_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with a null (or NaN in floating columns) in any of ``cols``."""
    cols = list(cols or df.columns)
    floats = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(f"`{c}`").isNull() | (F.isnan(F.col(f"`{c}`")) if c in floats else F.lit(False))
    return df.filter(cond)


# ---------------------------------------------------------------------------------------------
# Joins


def lookup_join(df: DataFrame, dim: DataFrame, key: str | Sequence[str], default: dict | None = None) -> DataFrame:
    """Left join to a dimension table; missing matches take ``default`` values.

    The dimension is not hinted: adaptive execution broadcasts it when its measured size is small
    and falls back to a shuffle join otherwise.
    """
    out = df.join(dim, key, "left")
    return out.withColumns({k: F.coalesce(F.col(k), F.lit(v)) for k, v in (default or {}).items()})


def align_predictions(actual: DataFrame, predicted: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Truth beside prediction, paired by a unique key (never by position)."""
    return actual.join(predicted, key, "inner")


def match_known(df: DataFrame, known: DataFrame, keys: str | Sequence[str], keep: bool = True) -> DataFrame:
    """Rows whose key is (``keep``) or is not in a reference list: a semi or anti join."""
    return df.join(known, keys, "left_semi" if keep else "left_anti")


def calendar_join(series: DataFrame, calendar: DataFrame, ds: str = "ds") -> DataFrame:
    """0/1 flag per calendar event for days in [date + lower_window, date + upper_window].

    The interval join becomes an equi-join: each event expands to its window days first, so the
    calendar side is small and the series side is not replicated.
    """
    days = calendar.select("holiday", F.explode(F.sequence(F.col("lower_window"), F.col("upper_window"))).alias("_o"),
                           F.col("ds").cast("date").alias("_d"))
    days = days.select("holiday", F.date_add("_d", F.col("_o")).alias(ds)).distinct()
    names = [r.holiday for r in calendar.select("holiday").distinct().orderBy("holiday").collect()]
    wide = days.groupBy(ds).agg(*[F.max(F.when(F.col("holiday") == n, 1)).alias(n) for n in names])
    out = series.join(wide, ds, "left")
    return out.withColumns({n: F.coalesce(F.col(n), F.lit(0)).cast("int") for n in names})


def grid(spark, axes: dict[str, Sequence]) -> DataFrame:
    """Every combination of the axis values: a parameter grid built from the parameter lists
    themselves (its size is the product of the axis lengths, never a function of the data)."""
    import itertools
    return spark.createDataFrame(list(itertools.product(*axes.values())), list(axes))


def even_range(start: float, stop: float, num: int) -> list[float]:
    """``num`` evenly spaced values from start to stop inclusive (an axis for ``grid``)."""
    return [start + (stop - start) * i / (num - 1) for i in range(num)] if num > 1 else [start]


# ---------------------------------------------------------------------------------------------
# Aggregation and profiling


def _agg_exprs(aggs: dict[str, Sequence[str]]) -> list[Column]:
    fns = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max, "mean": F.avg,
           "std": F.stddev_samp, "std_pop": F.stddev_pop, "var": F.var_samp}
    return [fns[fn](F.col(f"`{c}`")).alias(f"{fn}_{c}") for c, names in aggs.items() for fn in names]


def global_agg(df: DataFrame, aggs: dict[str, Sequence[str]]) -> DataFrame:
    """One row of aggregates, e.g. ``{"price": ["mean", "std", "std_pop"]}``."""
    return df.agg(*_agg_exprs(aggs))


def group_agg(df: DataFrame, keys: Sequence[str], aggs: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """The same per key; by default the mean of every numeric column."""
    if aggs is None:
        aggs = {f.name: ["mean"] for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in keys}
    return df.groupBy(*keys).agg(*_agg_exprs(aggs))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(distinct rows of ``cols``, one row with the non-null distinct count of each column)."""
    return (df.select(*cols).distinct(), df.agg(*[F.count_distinct(c).alias(f"n_{c}") for c in cols]))


def value_counts(df: DataFrame, col: str, where: Column | None = None) -> DataFrame:
    """Frequencies, largest first, ties by value; the first row is the mode."""
    base = df.filter(where) if where is not None else df
    return base.groupBy(col).agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col(col))


def conditional_share(df: DataFrame, predicate: Column, of: str | None = None) -> DataFrame:
    """Count and percentage of rows matching; the base is all rows or the non-null ``of`` values."""
    base = F.count(F.lit(1)) if of is None else F.count(of)
    return df.agg(F.count_if(predicate).alias("n"), base.alias("base")).withColumn(
        "pct", F.try_divide(100.0 * F.col("n"), F.col("base")))


def describe(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Typed summary per column (and group): count, mean, std, min, quartiles, max.

    Strings get count, distinct, top value and its frequency instead.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    nums = [c for c in cols if isinstance(types[c], NumericType)]
    strs = [c for c in cols if c not in nums]
    out = []
    if nums:
        long = df.select(*by, F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                                                   for c in nums])).alias("x")).select(*by, "x.*")
        keys = [*by, "column_name"]
        # Null is a group of its own; a struct of keys is never null itself, so such groups survive joins.
        long = long.select(F.struct(*keys).alias("_key"), "v")
        m = long.groupBy("_key").agg(F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
                                     F.min("v").alias("min"), F.max("v").alias("max"))
        q = percentile_columns(long, ["_key"], "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
        out.append(m.join(q, "_key", "left").select("_key.*", "*").drop("_key"))
    if strs:
        long = df.select(*by, F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
                                                   for c in strs])).alias("x")).select(*by, "x.*")
        keys = [*by, "column_name"]
        freq = long.filter(F.col("v").isNotNull()).groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("_f"))
        top = freq.groupBy(*keys).agg(F.count(F.lit(1)).alias("unique"), F.sum("_f").alias("count"),
                                      F.min_by(F.struct("v", "_f"), F.struct(-F.col("_f"), F.col("v"))).alias("_t"))
        out.append(top.select(*keys, "count", "unique", F.col("_t.v").alias("top"), F.col("_t._f").alias("freq")))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o, allowMissingColumns=True)
    return res


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson coefficient over complete pairs; null for a constant column or fewer than 2 pairs."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    a, b = F.when(both, F.col(x).cast("double")), F.when(both, F.col(y).cast("double"))
    return df.agg(F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b)).alias("corr"))


def calendar_agg(df: DataFrame, ts: str, part: str, aggs: dict[str, Sequence[str]]) -> DataFrame:
    """Aggregates per year, calendar month (pooled over years), hour, or weekday of ``ts``."""
    parts = {"year": F.year, "month": F.month, "hour": F.hour, "weekday": F.weekday, "day": F.dayofmonth}
    return df.groupBy(parts[part](F.col(ts)).alias(part)).agg(*_agg_exprs(aggs))


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width counts from min to max, the last bin closed (empty bins included)."""
    from quarry.plans.taxi import equal_width_histogram
    return equal_width_histogram(df, col, bins)


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    from quarry.plans.taxi import box_stats as _box
    return _box(df, value, list(by))


def binned_2d(df: DataFrame, x: str, y: str, value: str, bins: int, x_range: tuple, y_range: tuple) -> DataFrame:
    """Count and mean of ``value`` per cell of a bins x bins grid (upper edges in the last cell)."""
    def cell(c, lo, hi):
        return F.least(F.floor((F.col(c) - F.lit(lo)) / F.lit((hi - lo) / bins)) + 1, F.lit(bins)).cast("int")
    inside = F.col(x).between(*x_range) & F.col(y).between(*y_range)
    return (df.filter(inside).groupBy(cell(x, *x_range).alias("x_cell"), cell(y, *y_range).alias("y_cell"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean")))


def label_rate(df: DataFrame, category: str, label: str, positive=1) -> DataFrame:
    """Rows and positive rate per category."""
    return (df.groupBy(category).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == positive).alias("n_positive"))
            .withColumn("positive_rate", F.col("n_positive") / F.col("n")))


# ---------------------------------------------------------------------------------------------
# Windows, sorting, sampling


def forward_fill(df: DataFrame, cols: Sequence[str], by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Carry the last non-null value forward within each key, in ``order``."""
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(w) for c in cols})


def row_index(df: DataFrame, order: Sequence[Column | str], by: Sequence[str] | None = None, name: str = "row_index") -> DataFrame:
    """Position from 0 in ``order`` (per key with ``by``; globally without a single-task stage)."""
    if by:
        return df.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order)) - 1)
    return global_position(df, order, "_p").withColumn(name, F.col("_p") - 1).drop("_p")


def sequence_windows(df: DataFrame, by: Sequence[str], order: str, cols: Sequence[str], length: int) -> DataFrame:
    """Inputs: the previous ``length`` rows' values (oldest first, one struct per row); target: this row."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(-length, -1)
    out = df.withColumn("inputs", F.collect_list(F.struct(*cols)).over(w))
    return out.filter(F.size("inputs") == length)


def sort_limit(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Top ``n`` in ``order`` (a per-partition top-k, then a merge). Reverse the order for a tail."""
    return df.orderBy(*order).limit(n)


def arg_extreme(df: DataFrame, value: str, cols: Sequence[str], key: str, by: Sequence[str] = (),
                largest: bool = True) -> DataFrame:
    """The row at the maximum (or minimum) of ``value``; ties go to the smallest ``key`` of any type.

    Rows without a value count only where a group has no other; an empty table gives no row.
    """
    best = F.col(value).desc_nulls_last() if largest else F.col(value).asc_nulls_last()
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(*by).orderBy(best, key)))
    return ranked.filter("_rank = 1").select(*by, *cols)


def slice_rows(df: DataFrame, order: Sequence[Column | str], start: int, stop: int) -> DataFrame:
    """Rows at positions [start, stop) in ``order``."""
    ranked = global_position(df, order, "_p")
    return ranked.filter((F.col("_p") > start) & (F.col("_p") <= stop)).drop("_p")


def trim_top(df: DataFrame, col: str, key: str, fraction: float) -> DataFrame:
    """Drop the floor(n * fraction) largest rows by rank (ties by key, larger first)."""
    from quarry.plans.taxi import trim_top_fraction
    return trim_top_fraction(df, [F.col(col).desc(), F.col(key).desc()], fraction)


def sample_rows(df: DataFrame, key: str, n: int, by: Sequence[str] = (), seed: int = 0) -> DataFrame:
    """Exactly ``n`` rows (per stratum with ``by``): the smallest seeded hashes of the key."""
    u = df.withColumn("_u", seeded_unit(key, seed))
    if by:
        return top_k_per_group(u, list(by), ["_u", key], n).drop("_u")
    return u.orderBy("_u", key).limit(n).drop("_u")


def shuffle_batches(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """A seeded permutation cut into numbered batches of ``size`` rows."""
    u = df.withColumn("_u", seeded_unit(key, seed))
    ranked = global_position(u, ["_u", key], "_p")
    return ranked.withColumn("batch", ((F.col("_p") - 1) / size).cast("long")).drop("_u", "_p")


def random_split(df: DataFrame, key: str, weights: Sequence[float], seed: int = 0) -> list[DataFrame]:
    """Disjoint, complete splits by thresholds on the seeded key hash (same on any layout)."""
    total = float(sum(weights))
    edges, acc = [], 0.0
    for w in weights:
        acc += w / total
        edges.append(acc)
    u = df.withColumn("_u", seeded_unit(key, seed))
    out, lo = [], 0.0
    for i, hi in enumerate(edges):
        cond = (F.col("_u") >= lo) & ((F.col("_u") < hi) if i < len(edges) - 1 else F.lit(True))
        out.append(u.filter(cond).drop("_u"))
        lo = hi
    return out


def ordered_split(df: DataFrame, by: Sequence[str], order: str, test_size: float | int) -> DataFrame:
    """Marks the last k rows (int) or round(n * fraction) rows (float) of each key as ``test``."""
    w = Window.partitionBy(*by)
    pos = F.row_number().over(w.orderBy(F.col(order).desc()))
    n = F.count(F.lit(1)).over(w)
    k = F.lit(test_size) if isinstance(test_size, int) else F.bround(n * F.lit(test_size))
    return df.withColumn("split", F.when(pos <= k, "test").otherwise("train"))


# ---------------------------------------------------------------------------------------------
# Set operations and reshaping


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Append by column name, keeping duplicates; missing columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def transpose(df: DataFrame, index: str, columns: Sequence[str] | None = None, pivot_values: Sequence | None = None) -> DataFrame:
    """Wide value columns to (index, column, value) rows; with ``pivot_values`` back to one column per
    listed index value (a bounded pivot)."""
    columns = list(columns or [c for c in df.columns if c != index])
    long = df.unpivot(index, columns, "column", "value")
    if pivot_values is None:
        return long
    return long.groupBy("column").pivot(index, list(pivot_values)).agg(F.first("value"))


# ---------------------------------------------------------------------------------------------
# Cleaning and features


def drop_missing(df: DataFrame, how: str = "any", thresh: int | None = None, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with any or all missing values; ``thresh`` is the least number of non-null values kept."""
    return df.na.drop(how=how, thresh=thresh, subset=list(subset) if subset else None)


def fill_constant(df: DataFrame, value, subset: Sequence[str] | None = None) -> DataFrame:
    """A scalar fills only columns of its type; a dictionary fills by column."""
    return df.na.fill(value, subset=list(subset) if subset else None) if not isinstance(value, dict) else df.na.fill(value)


def fill_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls with the column mean (a one-row aggregate attached by broadcast)."""
    means = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols])
    return attach_totals(df, means).withColumns({c: F.coalesce(F.col(c), F.col(f"_m_{c}")) for c in cols}).drop(
        *[f"_m_{c}" for c in cols])


def fill_group_mean(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Fill nulls with the mean of the row's group; an all-null group stays null."""
    means = df.groupBy(*by).agg(F.avg(col).alias("_gm"))
    return df.join(means, list(by), "left").withColumn(col, F.coalesce(F.col(col), F.col("_gm"))).drop("_gm")


def recode(df: DataFrame, col: str, mapping: dict, unmatched: str = "null") -> DataFrame:
    """Map values; unmatched ones become null (``"null"``) or stay as they are (``"keep"``)."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    hit = F.try_element_at(m, F.col(col))
    return df.withColumn(col, hit if unmatched == "null" else F.coalesce(hit, F.col(col)))


def index_categories(df: DataFrame, cols: Sequence[str], order: str = "frequency") -> DataFrame:
    """Integer codes per level by falling frequency (ties by value) or alphabetically, with cardinality
    and embedding width min(50, (n + 1) // 2)."""
    from quarry.plans.loans import category_codes
    codes = category_codes(df, list(cols))
    if order == "alphabet":
        codes = codes.withColumn("code", (F.row_number().over(Window.partitionBy("column_name").orderBy("value")) - 1).cast("int"))
    return codes


def dummies(df: DataFrame, cols: Sequence[str], drop_first: bool = False) -> DataFrame:
    """One 0/1 column per level named ``COL_value``, levels in order; a missing value stays missing in each.

    The result is as wide as there are levels. For columns with very many, ``index_categories`` and a sparse
    ``one_hot`` vector keep rows small.
    """
    new = {}
    for c in cols:
        levels = [r[0] for r in df.select(c).filter(F.col(c).isNotNull()).distinct().orderBy(c).collect()]
        new |= {f"{c}_{lv}": (F.col(c) == F.lit(lv)).cast("int") for lv in levels[1 if drop_first else 0:]}
    return df.withColumns(new) if new else df


def minmax_scale(train: DataFrame, df: DataFrame, cols: Sequence[str], inverse: bool = False) -> DataFrame:
    """Scale by the training range without clipping (a constant column gives 0), or back."""
    from quarry.plans.diabetes import minmax_apply, minmax_invert, minmax_ranges
    ranges = minmax_ranges(train, list(cols))
    return minmax_invert(df, ranges, list(cols)) if inverse else minmax_apply(df, ranges, list(cols))


def standard_scale(df: DataFrame, cols: Sequence[str], center: bool = False) -> DataFrame:
    """Divide by the sample standard deviation (and subtract the mean when ``center``)."""
    stats = df.agg(*[F.stddev_samp(c).alias(f"_s_{c}") for c in cols], *[F.avg(c).alias(f"_m_{c}") for c in cols])
    j = attach_totals(df, stats)
    return j.withColumns({c: F.try_divide(F.col(c) - (F.col(f"_m_{c}") if center else F.lit(0.0)), F.col(f"_s_{c}"))
                          for c in cols}).drop(*[f"_s_{c}" for c in cols], *[f"_m_{c}" for c in cols])


def quantile_bins(df: DataFrame, col: str, q: int) -> DataFrame:
    """Equal-frequency bin from 0: the number of interpolated edges strictly below the value."""
    from quarry.plans.loans import quantile_bins as _qb
    return _qb(df, col, q).withColumnRenamed("_bin", f"{col}_bin")


def percentiles(df: DataFrame, col: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    return exact_percentiles(df, list(by), col, list(probs))
