"""Scalar Column functions: rounding and formatting, dates, strings, maths, arrays and JSON fields.

All are built-in expressions, so they stay inside whole-stage code generation (array lambdas are
evaluated by the interpreter but still in the JVM).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_format(df: DataFrame, cols: Sequence[str], digits: int = 2, mode: str = "half_up",
                 thousands: bool = False) -> DataFrame:
    """Cast to double (bad text becomes null), round half up or half even, optionally format as
    text with thousands separators."""
    rnd = F.round if mode == "half_up" else F.bround
    out = df.withColumns({c: rnd(F.col(c).try_cast("double"), digits) for c in cols})
    return out.withColumns({c: F.format_number(F.col(c), digits) for c in cols}) if thousands else out


def weekday_number(ts: Column | str, base: str = "monday0") -> Column:
    """Weekday in one of three numberings: 'sunday1' (Sunday = 1), 'monday0', 'monday1'."""
    t = _c(ts)
    return {"sunday1": F.dayofweek(t), "monday0": F.weekday(t), "monday1": F.weekday(t) + 1}[base]


def date_parts(df: DataFrame, ts: str, parts: Sequence[str] = ("year", "month", "day", "hour", "weekday"),
               weekday_base: str = "monday0") -> DataFrame:
    fns = {"year": F.year, "month": F.month, "day": F.dayofmonth, "hour": F.hour, "dayofyear": F.dayofyear,
           "weekofyear": F.weekofyear}
    cols = {p: (weekday_number(ts, weekday_base) if p == "weekday" else fns[p](F.col(ts))) for p in parts}
    return df.withColumns({f"{ts}_{p}": v for p, v in cols.items()})


def parse_datetime(col: Column | str, fmt: str) -> Column:
    """Parse text to a timestamp with a pattern such as 'd/M/yyyy HH:mm:ss'; bad input gives null."""
    return F.try_to_timestamp(_c(col), F.lit(fmt))


def year_of_text(col: Column | str) -> Column:
    """The four-digit year at the end of a date string such as 'Mon-YYYY'."""
    return F.regexp_extract(_c(col), r"(\d{4})\s*$", 1).try_cast("int")


def shift_dates(col: Column | str, months: int = 0, weeks: int = 0, days: int = 0) -> Column:
    """Calendar arithmetic; month ends are clamped (Jan 31 + 1 month = Feb 28/29)."""
    d = F.add_months(_c(col), months) if months else _c(col).cast("date")
    return F.date_add(d, 7 * weeks + days)


def season_flags(df: DataFrame, ts: str, months: Sequence[int] = (9, 10, 11, 12, 1), weekday: int = 6) -> DataFrame:
    """In season (by month), its complement, and in-season days of one weekday (Monday 0, Sunday 6)."""
    on = F.month(F.col(ts)).isin(*months)
    return df.withColumns({"on_season": on, "off_season": ~on, "on_season_weekday": on & (F.weekday(F.col(ts)) == weekday)})


def capitalize(col: Column | str) -> Column:
    """First character upper-case, the rest lower-case (only the first word, unlike initcap)."""
    c = _c(col)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def string_features(df: DataFrame, col: str) -> DataFrame:
    """Length, first letter, case variants, and the first number found in the text."""
    c = F.col(col)
    return df.withColumns({f"{col}_length": F.length(c), f"{col}_first": F.substring(c, 1, 1),
                           f"{col}_upper": F.upper(c), f"{col}_lower": F.lower(c), f"{col}_capitalized": capitalize(c),
                           f"{col}_number": F.regexp_extract(c, r"(\d+)", 1).try_cast("int")})


def postal_code(col: Column | str, digits: int = 5) -> Column:
    """The last ``digits`` characters of the trimmed text (an address ending in a postal code)."""
    return F.substring(F.regexp_replace(_c(col), r"^\s+|\s+$", ""), -digits, digits)


def sigmoid(col: Column | str) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_c(col)))


def hhmm_hour(col: Column | str) -> Column:
    """Hour of an hhmm integer such as 1745."""
    return F.floor(_c(col) / 100).cast("int")


def radial_lift(x: Column | str, y: Column | str, scale: float = 4.0) -> Column:
    return F.lit(scale) * F.hypot(_c(x), _c(y))


def math_features(df: DataFrame, specs: dict[str, Column]) -> DataFrame:
    """Add numeric feature columns given as Column expressions (sin, pow, abs, ...)."""
    return df.withColumns(specs)


def scale_array(col: Column | str, factor: float) -> Column:
    """Element-wise multiply, e.g. pixels / 255."""
    return F.transform(_c(col), lambda v: v * F.lit(factor))


def dot(a: Column | str, b: Column | str) -> Column:
    return F.aggregate(F.zip_with(_c(a), _c(b), lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def array_features(col: Column | str) -> dict[str, Column]:
    """A few per-row array reductions: size, sum, max and the position of the max (0-based)."""
    c = _c(col)
    return {"size": F.size(c), "sum": F.aggregate(c, F.lit(0.0), lambda acc, v: acc + v),
            "max": F.array_max(c), "argmax": F.array_position(c, F.array_max(c)) - 1}


def linear_projection(col: Column | str, weights: Sequence[Sequence[float]], bias: Sequence[float] | None = None) -> Column:
    """x W + b for each row's vector ``x`` and a small literal matrix W (inputs x outputs)."""
    outs = []
    for j in range(len(weights[0])):
        wj = F.array(*[F.lit(float(weights[i][j])) for i in range(len(weights))])
        outs.append(dot(col, wj) + F.lit(float(bias[j]) if bias else 0.0))
    return F.array(*outs)


def softmax(col: Column | str, temperature: float = 1.0) -> Column:
    c = _c(col)
    m = F.array_max(c)
    e = F.transform(c, lambda v: F.exp((v - m) / F.lit(temperature)))
    total = F.aggregate(e, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(e, lambda v: v / total)


def softmax_argmax(df: DataFrame, col: str, temperature: float = 1.0) -> DataFrame:
    """Class probabilities, the winning index (first on ties) and its confidence."""
    p = softmax(col, temperature)
    return (df.withColumn("probabilities", p)
            .withColumn("predicted", (F.array_position("probabilities", F.array_max("probabilities")) - 1).cast("int"))
            .withColumn("confidence", F.array_max("probabilities")))


def json_fields(df: DataFrame, col: str, schema: str) -> DataFrame:
    """Parse a JSON payload with an explicit schema into a struct column ``<col>_parsed``."""
    return df.withColumn(f"{col}_parsed", F.from_json(F.col(col), schema))


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    from quarry.functions.geo import haversine_km as _h
    return _h(lat1, lon1, lat2, lon2)


def seasonal_terms(t: Column, period: float, order: int) -> Column:
    """[sin(2 pi k t / P), cos(2 pi k t / P) for k = 1..order] for custom periods (30.5, 91.25, ...)."""
    terms = []
    for k in range(1, order + 1):
        a = F.lit(2 * math.pi * k / period) * t
        terms += [F.sin(a), F.cos(a)]
    return F.array(*terms)
