"""Least squares from sufficient statistics.

Spark sums the centred cross-products of the features and the label in one aggregate pass (after
a pass for the means); only the p x p system travels to the driver, whatever the row count. The
intercept is never penalised: it is recovered from the means after the centred solve.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _complete(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    cols = [*features, label]
    sel = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return sel.filter(cond)


def least_squares(df: DataFrame, features: Sequence[str], label: str, alpha: float = 0.0) -> dict:
    """Fit ``label = b0 + sum b_j x_j`` minimising SSE + alpha * sum b_j^2 (b0 unpenalised).

    Returns ``{"intercept", "coefficients" (dict), "n", "r2"}``; rows with a missing value are skipped.
    """
    data = _complete(df, features, label)
    names = [*features, label]
    means_row = data.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in names]).first()
    n = int(means_row["n"])
    if n == 0:
        return {"intercept": None, "coefficients": {f: None for f in features}, "n": 0, "r2": None}
    mu = {c: float(means_row[c]) for c in names}
    centred = {c: F.col(c) - F.lit(mu[c]) for c in names}
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = data.agg(*[F.sum(centred[a] * centred[b]).alias(f"{a}\u0001{b}") for a, b in pairs]).first()
    p = len(features)
    gram = np.zeros((p + 1, p + 1))
    for a, b in pairs:
        i, j = names.index(a), names.index(b)
        gram[i, j] = gram[j, i] = float(sums[f"{a}\u0001{b}"])
    xtx = gram[:p, :p] + alpha * np.eye(p)
    xty = gram[:p, p]
    w = np.linalg.lstsq(xtx, xty, rcond=None)[0] if p else np.zeros(0)
    intercept = mu[label] - sum(w[j] * mu[f] for j, f in enumerate(features))
    sst = gram[p, p]
    # residual sum of squares of the centred fit: yy - 2 w'Xy + w'XXw (exact algebra, no 3rd pass)
    ssr = sst - 2 * float(w @ xty) + float(w @ gram[:p, :p] @ w)
    r2 = None if sst == 0 else float(1.0 - ssr / sst)
    return {"intercept": float(intercept), "coefficients": {f: float(w[j]) for j, f in enumerate(features)},
            "n": n, "r2": r2}


def fit_table(spark, fit: dict, with_stats: bool = True) -> DataFrame:
    """A fit as rows ``(term, coefficient[, n, r2])`` with the intercept first."""
    rows = [("intercept", fit["intercept"])] + list(fit["coefficients"].items())
    if with_stats:
        return spark.createDataFrame([(t, c, fit["n"], fit["r2"]) for t, c in rows],
                                     "term string, coefficient double, n bigint, r2 double")
    return spark.createDataFrame(rows, "term string, coefficient double")
