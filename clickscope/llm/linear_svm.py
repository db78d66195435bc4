"""A linear support vector machine for a bounded number of rows."""

from __future__ import annotations

import numpy as np


def fit_svm(rows: np.ndarray, side: np.ndarray, cost: float = 10.0, steps: int = 150) -> np.ndarray:
    """Weights (last one: bias) that part rows with ``side`` +1 from those with -1.

    Minimises squared hinge loss with an L2 penalty by accelerated gradient
    steps; both sides weigh the same whatever their size. ``rows`` have length one.
    """
    balance = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum()))
    w = last = np.zeros(rows.shape[1] + 1, np.float32)
    rate = 1 / (1 / cost + 4.0)
    for t in range(steps):
        ahead = w + (t / (t + 3)) * (w - last)
        slack = np.maximum(0, 1 - side * (rows @ ahead[:-1] + ahead[-1]))
        pull = (-2 * balance * side * slack).astype(np.float32)
        gradient = np.append(rows.T @ pull, pull.sum()) + ahead / cost * np.append(np.ones(rows.shape[1]), 0)
        last, w = w, (ahead - rate * gradient).astype(np.float32)
    return w
