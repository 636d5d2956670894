"""Percentile ranks over whole tables without sending a table to one task.

An exact percentile rank needs, for each value, the number of values strictly
below it in its group.  A window over the whole group would put every row of
the group in one task, so the count is built in steps that stay distributed:

1. count rows per (group, distinct value), with map-side partial aggregation;
2. cut each group's distinct values into ``buckets`` ranges at approximate
   quantiles of the distinct values (a bounded sketch per group);
3. a running sum of counts inside each (group, bucket) gives the rows below a
   value within its bucket; a running sum of bucket totals (at most ``buckets``
   rows per group) gives the rows in earlier buckets;
4. the sum of both is the exact count below, joined back on (group, value).

Each window therefore holds at most one bucket of distinct values, however many
rows carry them: a value held by a third of all rows is one row after step 1.

Approximate ranks (``approx_rank_fractions``) need only one pass: a quantile
sketch per group, collected to the driver (its size is fixed by the grid, not by
the data), and a vectorised search of each value in its group's grid.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arealens.functions.numeric import half_up_units
from arealens.session import stage_table

# Ranges into which each group's distinct values are cut.
BUCKETS = 64


def count_lower(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    buckets: int = BUCKETS,
    accuracy: int = 10000,
) -> DataFrame:
    """Per (groups, distinct non-null value): ``_lower`` rows strictly below, ``_n`` rows in group.

    ``buckets`` only balances the work; any value gives the same exact counts.
    The distinct-value counts are written once to the checkpoint folder and
    every later step reads them, so the input plan runs once for them.
    """
    groups = list(groups)
    counts = stage_table(
        df.sparkSession,
        df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c")),
        "value_counts",
    )
    if not groups:
        counts = counts.withColumn("_g", F.lit(0))
        groups = ["_g"]
    probs = [i / buckets for i in range(1, buckets)] or [0.0]
    bounds = counts.groupBy(*groups).agg(
        F.percentile_approx(value, probs, accuracy).alias("_bounds")
    )
    counts = counts.join(bounds, groups).withColumn(
        "_b", F.size(F.filter("_bounds", lambda x: x < F.col(value)))
    ).drop("_bounds")
    below_in_bucket = (
        Window.partitionBy(*groups, "_b").orderBy(value)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = counts.withColumn("_lower_in", F.coalesce(F.sum("_c").over(below_in_bucket), F.lit(0)))
    earlier_buckets = (
        Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    )
    per_bucket = (
        counts.groupBy(*groups, "_b")
        .agg(F.sum("_c").alias("_bc"))
        .withColumn("_offset", F.coalesce(F.sum("_bc").over(earlier_buckets), F.lit(0)))
        .withColumn("_n", F.sum("_bc").over(Window.partitionBy(*groups)))
    )
    out = counts.join(per_bucket.drop("_bc"), [*groups, "_b"]).select(
        *groups, value, (F.col("_offset") + F.col("_lower_in")).cast("long").alias("_lower"),
        F.col("_n").cast("long").alias("_n"),
    )
    return out.drop("_g") if "_g" in groups else out


def rank_units(lower: Column, n: Column, scale: int = 10000) -> Column:
    """lower / (n - 1) rounded half up to 1/scale, as a count of 1/scale units; 0 when n = 1."""
    return F.when(n > 1, half_up_units(lower, n - 1, scale)).when(n == 1, F.lit(0).cast("long"))


def percentile_rank_units(
    df: DataFrame,
    id_col: str,
    values: dict[str, Column],
    scale: int = 10000,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Exact percentile ranks of several columns over all rows, in 1/scale units.

    ``values`` maps an output name to a value expression (null = not ranked).
    Returns ``id_col`` plus one long column per name: the count of values
    strictly below over (N - 1), rounded half up; 0 when N = 1; null where
    the value is null.  ``id_col`` must be unique in ``df``.

    Missing values stay out of the join with the counts, where all of them
    would share one key; each id joins the result again with an unranked row.
    """
    names = list(values)
    wide = df.select(F.col(id_col), *[values[n].alias(n) for n in names])
    long = wide.unpivot([id_col], names, "_ind", "_v").filter(F.col("_v").isNotNull())
    lower = count_lower(long, ["_ind"], "_v", buckets=buckets)
    ranked = long.join(lower, ["_ind", "_v"]).select(
        id_col, "_ind", rank_units(F.col("_lower"), F.col("_n"), scale).alias("_units")
    )
    unranked = df.select(id_col, F.lit(names[0]).alias("_ind"), F.lit(None).cast("long").alias("_units"))
    return ranked.union(unranked).groupBy(id_col).pivot("_ind", names).agg(F.max("_units"))


def approx_rank_fractions(
    df: DataFrame,
    id_col: str,
    values: dict[str, Column],
    grid: int = 2000,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate percentile ranks of several columns: ``id_col`` plus one double per name.

    One grouped aggregation over the unpivoted values builds, per column, a
    grid of ``grid`` approximate quantiles and the exact count N of non-null
    values; both are fixed-size and go to the driver.  One vectorised pass (``mapInPandas``) then reads each
    value's share of values strictly below from its column's grid, scales it
    by N / (N - 1) to the exact rank's normalisation, clamps it to [0, 1] and
    rounds it to 4 decimals.  With the defaults the error is below 0.001 for
    any N >= 2.
    """
    names = list(values)
    wide = df.select(F.col(id_col), *[values[n].cast("double").alias(n) for n in names])
    probs = [(i - 0.5) / grid for i in range(1, grid + 1)]
    long = wide.unpivot([id_col], names, "_ind", "_v").filter(F.col("_v").isNotNull())
    stats = long.groupBy("_ind").agg(
        F.percentile_approx("_v", probs, accuracy).alias("_q"), F.count(F.lit(1)).alias("_n")
    ).collect()
    sketches = {n: (np.asarray([], dtype="float64"), 0) for n in names}
    for row in stats:
        sketches[row["_ind"]] = (np.asarray(row["_q"], dtype="float64"), int(row["_n"]))

    def rank_batches(batches):
        for pdf in batches:
            out = pd.DataFrame({id_col: pdf[id_col]})
            for name in names:
                grid_values, count = sketches[name]
                v = pdf[name].to_numpy(dtype="float64", na_value=np.nan)
                if count <= 1 or len(grid_values) == 0:
                    frac = np.zeros(len(v))
                else:
                    below = np.searchsorted(grid_values, v, side="left")
                    frac = np.clip(below / float(len(grid_values)) * count / (count - 1), 0.0, 1.0)
                out[name] = np.where(np.isnan(v), np.nan, np.round(frac, 4))
            yield out

    schema = T.StructType(
        [wide.schema[id_col]] + [T.StructField(n, T.DoubleType()) for n in names]
    )
    ranked = wide.mapInPandas(rank_batches, schema)
    return ranked.select(id_col, *[F.nanvl(F.col(n), F.lit(None)).alias(n) for n in names])
