"""Standardised indicators and their principal components.

Standardisation takes each feature's mean and sample standard deviation in one
aggregation (a fixed number of values reaches the driver) and z-scores rows
with plain column arithmetic; a constant feature becomes 0.  Components come
from Spark ML's ``PCA`` on the z-score vector: tasks accumulate the covariance
(here the correlation matrix) and only the small feature-by-feature matrix is
decomposed on the driver.  Each component's sign is fixed so its largest
absolute loading is positive (the first such feature on ties), making results
reproducible.  Area scores are dot products written as column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.operators.regression import assemble, complete_rows


def feature_moments(df: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and sample standard deviation of each feature (sd 0 for a constant or single row)."""
    row = df.agg(
        *[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)],
        *[F.stddev_samp(f).alias(f"s{i}") for i, f in enumerate(features)],
    ).first()
    out = {}
    for i, f in enumerate(features):
        mean = row[f"m{i}"]
        sd = row[f"s{i}"]
        out[f] = (0.0 if mean is None else float(mean), 0.0 if sd is None else float(sd))
    return out


def standardize(
    df: DataFrame, features: Sequence[str], keep: Sequence[str | Column] = ()
) -> DataFrame:
    """``keep`` columns and z_<feature> for the rows of ``df`` with no null feature."""
    rows = complete_rows(df, features, label=None)
    moments = feature_moments(rows, features)
    z = []
    for f in features:
        mean, sd = moments[f]
        if sd > 0:
            z.append(((F.col(f) - F.lit(mean)) / F.lit(sd)).alias(f"z_{f}"))
        else:
            z.append(F.lit(0.0).alias(f"z_{f}"))
    return rows.select(*keep, *z)


def principal_components(
    z_frame: DataFrame, features: Sequence[str], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Loadings (k x features) and variance shares (k) of the z-scores of ``features``."""
    zcols = [f"z_{f}" for f in features]
    vectors = assemble(z_frame.select(*zcols), zcols, "z")
    model = PCA(k=k, inputCol="z", outputCol="pcs").fit(vectors)
    loadings = orient_components(model.pc.toArray().T.copy())
    return loadings, model.explainedVariance.toArray()


def orient_components(loadings: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """Flip each row so its largest absolute loading is positive.

    Loadings equal in absolute value up to ``tolerance`` count as tied, and the
    first of them by position decides, so rounding noise cannot flip a sign.
    """
    out = loadings.copy()
    for j in range(out.shape[0]):
        size = np.abs(out[j])
        top = int(np.flatnonzero(size >= size.max() - tolerance)[0])
        if out[j, top] < 0:
            out[j] = -out[j]
    return out


def loadings_frame(
    spark: SparkSession, loadings: np.ndarray, features: Sequence[str], shares=None
) -> DataFrame:
    """(component, position, feature, loading[, share]) per component and feature."""
    rows = []
    for j in range(loadings.shape[0]):
        for i, f in enumerate(features):
            row = (j + 1, i + 1, f, float(loadings[j, i]))
            if shares is not None:
                row = row + (float(shares[j]),)
            rows.append(row)
    schema = "component bigint, position bigint, feature string, loading double"
    if shares is not None:
        schema += ", share double"
    return spark.createDataFrame(rows, schema)


def shares_frame(spark: SparkSession, shares) -> DataFrame:
    rows = [(j + 1, float(s)) for j, s in enumerate(shares)]
    return spark.createDataFrame(rows, "component bigint, share double")


def component_scores(
    z_frame: DataFrame, features: Sequence[str], loadings: np.ndarray, keep: Sequence[str]
) -> DataFrame:
    """``keep`` columns and pc1..pck: each row's z-scores dotted with each component."""
    scores = []
    for j in range(loadings.shape[0]):
        total = None
        for i, f in enumerate(features):
            term = F.col(f"z_{f}") * F.lit(float(loadings[j, i]))
            total = term if total is None else total + term
        scores.append(total.alias(f"pc{j + 1}"))
    return z_frame.select(*keep, *scores)
