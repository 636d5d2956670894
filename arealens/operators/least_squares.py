"""Linear regression of the rate on all indicators, with standard errors.

One aggregation gathers means and covariances (Spark merges them in a stable way), so
the rows are read once and only a table of 14 by 14 numbers reaches the caller's process.
There the normal equations are solved on correlations, which keeps indicators of very
different size (income in dollars, shares in percent) from spoiling each other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.columns import LABEL, MODEL_FEATURES

TERMS_SCHEMA = (
    "position bigint, term string, n bigint, coefficient double, std_error double, t_value double, r2 double"
)
#: Terms count as linearly dependent if a combination of them varies less than this share of one.
DEPENDENT = 1e-10


def gather_moments(df: DataFrame, columns: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, means and population covariances of the columns, in one pass."""
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    row = df.agg(
        F.count("*"),
        *(F.avg(c) for c in columns),
        *(F.covar_pop(columns[i], columns[j]) for i, j in pairs),
    ).first()
    n, means = row[0], np.array([v or 0.0 for v in row[1 : len(columns) + 1]])
    covariances = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, row[len(columns) + 1 :]):
        covariances[i, j] = covariances[j, i] = value or 0.0
    return n, means, covariances


def solve(n: int, means: np.ndarray, covariances: np.ndarray) -> tuple[np.ndarray, np.ndarray, float] | None:
    """Coefficients and standard errors (intercept first) and r2; the last column is the label.

    None if there are too few rows, the label is constant or terms depend on each other.
    """
    terms = len(means)
    spread = np.sqrt(np.diag(covariances))
    if n <= terms or not (spread > 1e-12 * (np.abs(means) + 1e-300)).all():
        return None
    scaled = covariances / np.outer(spread, spread)
    if np.linalg.eigvalsh(scaled[:-1, :-1])[0] < DEPENDENT:
        return None
    inverse = np.linalg.inv(scaled[:-1, :-1])
    weights = inverse @ scaled[:-1, -1]
    r2 = float(min(1.0, weights @ scaled[:-1, -1]))
    slopes = weights * spread[-1] / spread[:-1]
    intercept = means[-1] - slopes @ means[:-1]
    noise = (1.0 - r2) * spread[-1] ** 2 / (n - terms)
    errors = np.sqrt(noise * np.diag(inverse)) / spread[:-1]
    away = means[:-1] / spread[:-1]
    first = math.sqrt(noise * (1.0 + away @ inverse @ away))
    return np.array([intercept, *slopes]), np.array([first, *errors]), r2


def rate_regression(
    observations: DataFrame, features: Sequence[str] = MODEL_FEATURES, label: str = LABEL
) -> DataFrame:
    """One row per term: ordinary least squares of the label on an intercept and the features."""
    n, means, covariances = gather_moments(observations, [*features, label])
    solved = solve(n, means, covariances)
    rows = []
    for position, term in enumerate(["intercept", *features]):
        found = (None,) * 4
        if solved:
            value, error = float(solved[0][position]), float(solved[1][position])
            found = (value, error, value / error if error > 0 else None, solved[2])
        rows.append((position, term, n, *found))
    return observations.sparkSession.createDataFrame(rows, TERMS_SCHEMA)
