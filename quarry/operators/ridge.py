"""Per-group penalised least squares, for ``applyInPandas`` over bounded groups (one series each).

The helpers are small NumPy routines: a group's design rows arrive as one pandas frame, the
p x p normal equations are formed and solved, and only coefficients and sufficient statistics
(Gram matrix, X'y, y'y, n) go back to Spark, so a later update can add new sums to stored ones.
"""

from __future__ import annotations

import numpy as np


def design_matrix(rows) -> np.ndarray:
    return np.vstack([np.asarray(r, dtype=float) for r in rows]) if len(rows) else np.zeros((0, 0))


def solve(gram: np.ndarray, xty: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    a = gram + np.diag(penalty)
    try:
        return np.linalg.solve(a, xty)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(a, xty, rcond=None)[0]


def fit_stats(gram: np.ndarray, xty: np.ndarray, yty: float, n: int, penalty: np.ndarray) -> dict:
    """Coefficients, residual scale and effective number of parameters from sufficient statistics."""
    beta = solve(gram, xty, penalty)
    ssr = max(float(yty - 2 * beta @ xty + beta @ gram @ beta), 0.0)
    a_inv = np.linalg.pinv(gram + np.diag(penalty))
    dof = float(np.trace(a_inv @ gram))
    sigma = float(np.sqrt(ssr / max(n - dof, 1.0)))
    return {"beta": beta, "sigma": sigma, "dof": dof}
