"""Bootstrap intervals of correlations, from one pass over the areas.

A resample draws as many areas as there are, with replacement.  How often it takes an area
is close to a Poisson number of mean 1, and independent from area to area, so each task
draws these numbers for its own rows: from a hash of the area's code and the resample's
number, hence the same in every run.  Tasks send weighted sums, one row per resample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.columns import LABEL, MODEL_FEATURES
from arealens.operators.components import standardize
from arealens.session import stage_table

RESAMPLES = 2000
LOW, HIGH = 0.025, 0.975
#: A resample in which a standardised column varies less is taken as constant.
CONSTANT = 1e-12
_CHANCES = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
_STEP, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def draws(keys: np.ndarray, resamples: int) -> np.ndarray:
    """How often each resample (row) takes the area of each key (column)."""
    h = keys[None, :] + np.arange(1, resamples + 1, dtype=np.uint64)[:, None] * _STEP
    for shift in (30, 27):
        h = (h ^ (h >> np.uint64(shift))) * _SPREAD
    h ^= h >> np.uint64(31)
    return np.searchsorted(_CHANCES, (h >> np.uint64(11)) * 2.0**-53, side="right").astype(np.float64)


def _weighted_sums(features: int, resamples: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((resamples, 3 + 3 * features))
        for batch in batches:
            keys = batch.column(0).to_numpy().view(np.uint64)
            values = np.stack([c.to_numpy() for c in batch.columns[1:]], axis=1)
            x, y = values[:, :-1], values[:, -1:]
            columns = np.hstack([np.ones_like(y), y, y * y, x, x * x, x * y])
            for at in range(0, len(keys), 500):
                total += draws(keys[at : at + 500], resamples) @ columns[at : at + 500]
        sums = pa.array(list(total), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(range(resamples), pa.int64()), sums], names=["resample", "sums"])

    return run


def correlation_intervals(
    observations: DataFrame, features: Sequence[str] = MODEL_FEATURES, label: str = LABEL, resamples: int = RESAMPLES
) -> DataFrame:
    """Per feature: its correlation with the label over all areas and the 95% bootstrap interval.

    Null with fewer than 3 areas, or if the feature or the label is constant.  Values are
    rounded to 12 decimals, so that the order of summation doesn't show.
    """
    spark = observations.sparkSession
    areas = stage_table(spark, observations, "observations")
    columns = [*features, label]
    z = standardize(areas, columns, ["FIPS"])
    keyed = z.select(F.xxhash64("FIPS").alias("key"), *(f"z_{c}" for c in columns))
    k = len(features)
    sums = keyed.mapInArrow(_weighted_sums(k, resamples), "resample bigint, sums array<double>")
    totals = sums.groupBy("resample").agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(3 + 3 * k))).alias("s"))

    def mean(i: int):
        return F.try_divide(F.col("s")[i], F.col("s")[0])

    label_spread = mean(2) - mean(1) * mean(1)
    each = []
    for i in range(k):
        spread = mean(3 + k + i) - mean(3 + i) * mean(3 + i)
        together = mean(3 + 2 * k + i) - mean(3 + i) * mean(1)
        r = F.when((spread > CONSTANT) & (label_spread > CONSTANT), together / F.sqrt(spread * label_spread))
        each.append(F.struct(F.lit(i + 1).cast("bigint").alias("position"), r.alias("r")))
    within = totals.select(F.inline(F.array(*each)))
    ends = within.groupBy("position").agg(F.percentile("r", [LOW, HIGH]).alias("ends"))
    whole = areas.agg(F.count("*").alias("n"), F.array(*(F.struct(
        F.lit(i + 1).cast("bigint").alias("position"), F.lit(f).alias("feature"),
        F.try_divide(F.covar_pop(f, label), F.stddev_pop(f) * F.stddev_pop(label)).alias("r"),
    ) for i, f in enumerate(features))).alias("all")).select("n", F.inline("all"))

    def shown(value):
        return F.when((F.col("n") >= 3) & F.col("r").isNotNull(), F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)), 12))

    return whole.join(ends, "position", "left").select(
        "position", "feature", "n", shown(F.col("r")).alias("r"),
        shown(F.col("ends")[0]).alias("low"), shown(F.col("ends")[1]).alias("high"),
    )
