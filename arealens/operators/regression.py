"""Boosted regression trees of the rate on indicator groups, and their importances.

Models use Spark ML's ``GBTRegressor`` with its defaults as the analysis sets
them: 20 trees, depth 5, step 0.1, 32 bins, squared loss, no subsampling, and
an explicit seed.  Indicator values are used as delivered (-999 is a number);
rows with a null feature are left out.  Fitting is distributed by Spark ML;
only the fitted trees and importances reach the driver, and their size is
fixed by the model parameters, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arealens.columns import LABEL
from arealens.session import stage_table
from arealens.functions.numeric import largest_remainder_round

GBT_PARAMS = dict(
    maxIter=20, maxDepth=5, stepSize=0.1, maxBins=32, subsamplingRate=1.0,
    lossType="squared", seed=42,
)

IMPORTANCE_SCHEMA = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("feature", T.StringType()),
    T.StructField("importance", T.DoubleType()),
])


def complete_rows(
    df: DataFrame, features: Sequence[str], label: str | None = LABEL
) -> DataFrame:
    """Rows with no null feature (and a label, when ``label`` is given)."""
    cond = F.lit(True)
    if label is not None:
        cond = F.col(label).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return df.filter(cond)


def assemble(df: DataFrame, features: Sequence[str], output: str = "features") -> DataFrame:
    """Pack the listed numeric columns into one vector column, in order."""
    return VectorAssembler(inputCols=list(features), outputCol=output).transform(df)


def without_sentinels(df: DataFrame, features: Sequence[str], sentinel: float) -> DataFrame:
    """Turn the missing-value code into null in the listed features (so those rows drop out)."""
    return df.select(
        *[
            F.when(F.col(c) != F.lit(sentinel), F.col(c)).alias(c) if c in features else F.col(c)
            for c in df.columns
        ]
    )


def training_table(
    df: DataFrame, label: str = LABEL, ids: Sequence[str] = ()
) -> tuple[DataFrame, list[str]]:
    """Labelled rows and every other column (except ``ids``) as a feature, in schema order."""
    features = [c for c in df.columns if c != label and c not in ids]
    return df.filter(F.col(label).isNotNull()), features


def fit_gbt(
    df: DataFrame,
    features: Sequence[str],
    label: str = LABEL,
    sentinel: float | None = None,
    **params,
) -> GBTRegressionModel:
    """Fit boosted regression trees on the complete rows of ``df``.

    Values are used as delivered unless ``sentinel`` is given, in which case
    rows holding it in a feature are left out like rows with a null.
    """
    settings = {**GBT_PARAMS, **params}
    if sentinel is not None:
        df = without_sentinels(df, features, sentinel)
    train = assemble(complete_rows(df, features, label), features)
    model = GBTRegressor(featuresCol="features", labelCol=label, **settings).fit(train)
    return model


def importance_rows(model: GBTRegressionModel, features: Sequence[str]) -> list[tuple]:
    """(position, feature, importance) per feature, rounded to 6 decimals summing to 1."""
    raw = model.featureImportances.toArray().tolist()
    if len(raw) != len(features):
        raise ValueError(f"{len(raw)} importances for {len(features)} features")
    rounded = largest_remainder_round([max(0.0, v) for v in raw], 6)
    return [(i + 1, f, float(v)) for i, (f, v) in enumerate(zip(features, rounded))]


def importances_frame(
    spark: SparkSession, model: GBTRegressionModel, features: Sequence[str]
) -> DataFrame:
    return spark.createDataFrame(importance_rows(model, features), IMPORTANCE_SCHEMA)


def gbt_importances_by_group(
    spark: SparkSession,
    table: DataFrame,
    groups: dict[str, list[str]],
    label: str = LABEL,
    parallelism: int = 4,
    stage: bool = True,
) -> DataFrame:
    """One model per feature group over one staged input; (group, position, feature, importance).

    The narrow input (label and the union of all group features) is written
    once to the checkpoint folder and read back, so the join behind it runs
    once and each fit starts from a short lineage sized by the data.  The
    fits are independent Spark jobs and are submitted from ``parallelism``
    driver threads, so small fits share the executors instead of queueing.
    Pass ``stage=False`` when ``table`` is already read from written files.
    """
    needed = []
    for cols in groups.values():
        needed += [c for c in cols if c not in needed]
    prepared = table.select(label, *needed)
    if stage:
        prepared = stage_table(spark, prepared, "model_input")

    def fit(item):
        name, cols = item
        return [(name, *r) for r in importance_rows(fit_gbt(prepared, cols, label), cols)]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = [r for part in pool.map(fit, groups.items()) for r in part]
    schema = T.StructType([T.StructField("group", T.StringType()), *IMPORTANCE_SCHEMA.fields])
    return spark.createDataFrame(rows, schema)


def tree_summary(spark: SparkSession, model: GBTRegressionModel) -> DataFrame:
    """tree (1-based, boosting order), weight, depth and node count of each tree."""
    rows = [
        (i + 1, float(w), int(t.depth), int(t.numNodes))
        for i, (t, w) in enumerate(zip(model.trees, model.treeWeights))
    ]
    schema = "tree bigint, weight double, depth bigint, nodes bigint"
    return spark.createDataFrame(rows, schema)


def predict(model: GBTRegressionModel, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Score the complete rows of ``df``; adds ``prediction``."""
    scored = model.transform(assemble(complete_rows(df, features), features))
    return scored.drop("features")


def regression_metrics(
    scored: DataFrame, label: str = LABEL, prediction: str = "prediction"
) -> DataFrame:
    """n_test, rmse, mae and r2 of a scored frame, in one aggregation."""
    err = F.col(label) - F.col(prediction)
    agg = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum(err * err).alias("_sse"),
        F.sum(F.abs(err)).alias("_sae"),
        F.var_pop(label).alias("_var"),
    )
    n = F.col("n_test").cast("double")
    return agg.select(
        "n_test",
        F.sqrt(F.try_divide(F.col("_sse"), n)).alias("rmse"),
        F.try_divide(F.col("_sae"), n).alias("mae"),
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_var") * n)).alias("r2"),
    )
