"""Days on which a series' trend changed, found without being given any dates.

The slope may change on any candidate day, a week apart. An L1 penalty keeps most of these changes at exactly
zero. What remains is thinned out and moved to its best days without the penalty, until every bend left is
one that the data clearly call for. Each series is one small NumPy problem, bounded by its days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ridge import design_matrix
from quarry.plans.forecast import HISTORY_SHARE, design, history, spans_of

#: Days between candidates.
SPACING = 7


def sparse_fit(gram: np.ndarray, xty: np.ndarray, penalty: float, steps: int = 500) -> np.ndarray:
    """Coordinate descent for ``b'Gb / 2 - b'x + penalty * |b|``; most entries of the result are exactly zero."""
    beta = np.zeros(len(xty))
    for _ in range(steps):
        largest = 0.0
        for j in range(len(beta)):
            pull = xty[j] - gram[j] @ beta + gram[j, j] * beta[j]
            new = np.sign(pull) * max(abs(pull) - penalty, 0.0) / gram[j, j]
            largest = max(largest, abs(new - beta[j]))
            beta[j] = new
        if largest < 1e-6 * max(1e-300, np.abs(beta).max()):
            break
    return beta


def _rest(basis: np.ndarray, values: np.ndarray) -> np.ndarray:
    return values - basis @ (basis.T @ values)


def slope_changes(x: np.ndarray, day: np.ndarray, y: np.ndarray) -> list[tuple[int, float]]:
    """(day, change of slope per day) of a series; ``x`` has everything else that the series may follow."""
    first, upto = day.min(), day.min() + HISTORY_SHARE * (day.max() - day.min())
    candidates = np.arange(first + SPACING, upto, SPACING)
    left, size, _ = np.linalg.svd(x, full_matrices=False)
    basis = left[:, size > 1e-8 * size.max()]
    free = len(y) - basis.shape[1]
    if not len(candidates) or free < 30 or np.ptp(y) == 0:
        return []
    # What the other terms can explain is taken out of both sides, so only the bends compete.
    target = _rest(basis, y)
    bends = _rest(basis, np.maximum(day[:, None] - candidates, 0.0))
    norm = np.maximum(np.sqrt((bends ** 2).sum(axis=0)), 1e-9)
    unit = bends / norm
    # Noise from differences of neighbouring days, which hardly see a bend.
    noise = 1.4826 * np.median(np.abs(np.diff(target))) / np.sqrt(2)
    beta = sparse_fit(unit.T @ unit, unit.T @ target, max(noise, 1e-12 * np.abs(y).max()) * np.sqrt(2 * np.log(len(candidates))))
    def missed(chosen: list[int]) -> float:
        """The squared error that is left with bends on the chosen candidate days only."""
        gain = pull[chosen] @ np.linalg.lstsq(gram[np.ix_(chosen, chosen)], pull[chosen], rcond=None)[0] if chosen else 0.0
        return max(float(target @ target - gain), 0.0)

    def settled(chosen: list[int]) -> list[int]:
        """The same number of bends, each moved to its best day given the others."""
        for _ in range(5):
            before = list(chosen)
            for i in range(len(chosen)):
                low = chosen[i - 1] + 1 if i else 0
                high = chosen[i + 1] if i + 1 < len(chosen) else len(candidates)
                chosen[i] = min(range(low, high), key=lambda j: missed([*chosen[:i], j, *chosen[i + 1:]]))
            if chosen == before:
                break
        return chosen

    gram, pull = unit.T @ unit, unit.T @ target
    chosen = np.flatnonzero(beta).tolist()
    error = missed(chosen)
    while chosen:
        # One bend less, as long as that costs no more than noise would.
        fewer = min(([*chosen[:i], *chosen[i + 1:]] for i in range(len(chosen))), key=missed)
        fewer = settled(fewer)
        if missed(fewer) - error > 4 * np.log(len(y)) * error / max(1, free - 2 * len(chosen)):
            break
        chosen, error = fewer, missed(fewer)
    change = np.linalg.lstsq(gram[np.ix_(chosen, chosen)], pull[chosen], rcond=None)[0] / norm[chosen] if chosen else []
    return [(int(candidates[j]), float(c)) for j, c in zip(chosen, change) if c]


def trend_changes_of(hist: DataFrame) -> DataFrame:
    """series_id, change_date and slope_change (units of y per day) of every series in ``hist`` (series_id, ds, y).

    A series that follows one line, is constant or too short to tell gives no row.
    """
    keys = ["series_id"]
    rows = design(hist, spans_of(hist, keys), keys, with_trend_breaks=False)
    day = F.datediff("ds", F.lit("1970-01-01").cast("date")).alias("day")

    def find(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("day")
        scale = float(frame["y"].abs().max()) or 1.0
        found = slope_changes(design_matrix(list(frame["x"])), frame["day"].to_numpy(float), frame["y"].to_numpy(float) / scale)
        return pd.DataFrame([(frame["series_id"].iloc[0], d, c * scale) for d, c in found], columns=["series_id", "day", "slope_change"])

    found = rows.select(*keys, day, "x", F.col("y").cast("double").alias("y")).groupBy(*keys).applyInPandas(
        find, "series_id string, day int, slope_change double")
    return found.select("series_id", F.date_from_unix_date("day").alias("change_date"), "slope_change")


def trend_change_detection(spark: SparkSession, folder: str) -> DataFrame:
    """When, and by how much, the sales trend of each demand series changed."""
    return trend_changes_of(history(spark, folder))
