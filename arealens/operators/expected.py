"""Facility population that a region's social vulnerability predicts, judged by all other regions.

Each region is summed up by its weighted products of indicators, in one aggregation.  The
model for a region is solved from the sums of the others, so rows are read the same number
of times however many regions there are, and only one row per region leaves Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.columns import MODEL_FEATURES
from arealens.operators.least_squares import DEPENDENT
from arealens.session import stage_table

EXPECTED_SCHEMA = (
    "region string, areas bigint, E_TOTPOP bigint, TOTAL_PRISON_POP bigint, expected_population double, ratio double"
)


def solve_weighted(products: np.ndarray, totals: np.ndarray) -> np.ndarray | None:
    """Intercept and slopes from weighted products of the terms, intercept first, with each other and the label.

    None if the terms depend on each other.
    """
    means = products[0, 1:] / products[0, 0]
    covariances = products[1:, 1:] / products[0, 0] - np.outer(means, means)
    spread = np.sqrt(np.maximum(np.diag(covariances), 0))
    if not (spread > 1e-6).all():  # of terms scaled to a spread of about one
        return None
    scaled = covariances / np.outer(spread, spread)
    if np.linalg.eigvalsh(scaled)[0] < DEPENDENT:
        return None
    label = totals / products[0, 0]
    slopes = np.linalg.solve(scaled, (label[1:] - means * label[0]) / spread) / spread
    return np.array([label[0] - slopes @ means, *slopes])


def expected_region_population(observations: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """One row per region; the expectation is null where the other regions don't settle a model.

    Takes STATE, E_TOTPOP, TOTAL_PRISON_POP and the features of each area.  Areas weigh by
    their residents, and those without any are left out.
    """
    spark = observations.sparkSession
    rows = stage_table(spark, observations.where("E_TOTPOP > 0"), "region-observations")
    centres = rows.agg(*(F.avg(f) for f in features), *(F.stddev_pop(f) for f in features)).first()
    middle, scale = centres[: len(features)], centres[len(features) :]
    terms = [F.lit(1.0), *((F.col(f) - F.lit(m)) / F.lit(s or 1.0) for f, m, s in zip(features, middle, scale))]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i + 1)]
    sums = rows.groupBy("STATE").agg(
        F.count("*"), F.sum("E_TOTPOP"), F.sum("TOTAL_PRISON_POP"),
        *(F.sum(term * F.col("TOTAL_PRISON_POP")) for term in terms),
        *(F.sum(terms[i] * terms[j] * F.col("E_TOTPOP")) for i, j in pairs),
    )
    regions = sorted(sums.collect(), key=lambda r: r[0])
    counts = np.array([r[1] for r in regions])
    totals = np.array([r[4 : 4 + len(terms)] for r in regions])
    products = np.zeros((len(regions), len(terms), len(terms)))
    for k, r in enumerate(regions):
        for (i, j), value in zip(pairs, r[4 + len(terms) :]):
            products[k, i, j] = products[k, j, i] = value
    found = []
    for k, r in enumerate(regions):
        others = np.arange(len(regions)) != k
        expected = ratio = None
        if counts[others].sum() > len(features) + 1:
            model = solve_weighted(products[others].sum(axis=0), totals[others].sum(axis=0))
            if model is not None:
                expected = float(model @ products[k, 0])
                ratio = r[3] / expected if expected > 0 else None
        found.append((*r[:4], expected, ratio))
    return spark.createDataFrame(found, EXPECTED_SCHEMA)
