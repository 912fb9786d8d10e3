"""Independent NumPy solutions for checking logistic fits on small training sets."""

from __future__ import annotations

import numpy as np


def newton_l2(X: np.ndarray, y: np.ndarray, C: float, penalize_intercept: bool) -> np.ndarray:
    """Minimise 0.5*|w|^2 (+ b^2 if penalised) + C*sum(log-loss); returns [b, w...]."""
    n, d = X.shape
    A = np.hstack([np.ones((n, 1)), X])
    w = np.zeros(d + 1)
    P = np.eye(d + 1)
    if not penalize_intercept:
        P[0, 0] = 0.0
    for _ in range(200):
        p = 1.0 / (1.0 + np.exp(-A @ w))
        g = P @ w + C * A.T @ (p - y)
        H = P + C * (A.T * (p * (1 - p))) @ A
        step = np.linalg.solve(H, g)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    return w


def l1_kkt_violation(X: np.ndarray, y: np.ndarray, C: float, coef: np.ndarray) -> float:
    """Largest breach of the optimality conditions of |b| + |w|_1 + C*sum(log-loss)."""
    A = np.hstack([np.ones((X.shape[0], 1)), X])
    p = 1.0 / (1.0 + np.exp(-A @ coef))
    g = C * A.T @ (p - y)
    worst = 0.0
    for gj, wj in zip(g, coef):
        if abs(wj) > 1e-9:
            worst = max(worst, abs(gj + np.sign(wj)))
        else:
            worst = max(worst, abs(gj) - 1.0)
    return worst


def l1_objective(X: np.ndarray, y: np.ndarray, C: float, coef: np.ndarray) -> float:
    A = np.hstack([np.ones((X.shape[0], 1)), X])
    z = A @ coef
    t = np.where(y == 1, -z, z)
    loss = np.maximum(t, 0) + np.log1p(np.exp(-np.abs(t)))
    return float(np.abs(coef).sum() + C * loss.sum())


def l1_polish(X: np.ndarray, y: np.ndarray, C: float, coef: np.ndarray) -> np.ndarray:
    """Newton steps on the non-zero coefficients with their signs held fixed.

    If the given zero pattern and signs are those of the optimum, this reaches the
    exact optimum, so its objective bounds how far ``coef`` is from the minimum.
    """
    A = np.hstack([np.ones((X.shape[0], 1)), X])
    active = np.abs(coef) > 1e-9
    w = coef.copy()
    sgn = np.sign(w[active])
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-A @ w))
        Aa = A[:, active]
        g = sgn + C * Aa.T @ (p - y)
        H = C * (Aa.T * (p * (1 - p))) @ Aa
        step = np.linalg.solve(H, g)
        w[active] -= step
        if np.abs(step).max() < 1e-13:
            break
    return w
