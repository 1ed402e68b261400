"""Small helpers to fit classifiers on bounded, labelled samples."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part that no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % parts == part, F.lit(False))


def sampled(labelled: DataFrame, order_by: str, limit: int) -> DataFrame:
    """At most `limit` rows, chosen by a hash, so the choice is stable and follows no column's order."""
    return labelled.orderBy(F.xxhash64(order_by, F.lit(11)), order_by).limit(limit)


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last one is the intercept.

    With one class only, all weights but the intercept stay at zero.
    """
    x = np.column_stack([features, np.ones(len(features))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = logistic(x @ weights)
        gradient = x.T @ (labels - p) - penalty * weights
        curvature = (x * np.maximum(p * (1 - p), 1e-9)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curvature, gradient)
        weights += step / max(1.0, np.abs(step).max() / 4)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
