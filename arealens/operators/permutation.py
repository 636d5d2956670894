"""How much a model relies on each indicator: its loss in accuracy when one is shuffled.

Shuffling a column of any size needs no list of all its values in one place.  Rows are
dealt at random into groups of bounded size, lined up in random order within each, and
every row takes the value of the row before it; the first takes that of the last.  Each
value is used as often as before.  Places follow from a hash of the row's contents, so a
rerun gives the same result however the rows are stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arealens.columns import LABEL, MODEL_FEATURES
from arealens.operators.features import with_split
from arealens.operators.regression import complete_rows, fit_gbt, predict
from arealens.session import stage_table

REORDERINGS = 5
GROUP_ROWS = 20_000
#: Copies of a row are told apart in portions of this size, so that no task numbers them all.
PORTION = 10_000


def numbered_copies(rows: DataFrame) -> DataFrame:
    """``rows`` with a number ``copy`` that tells equal rows apart."""
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    portions = F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / PORTION))
    parts = counted.withColumn("portion", F.explode(portions)).repartition(F.xxhash64(*rows.columns), "portion")
    last = F.least(F.col("copies") - 1, (F.col("portion") + 1) * PORTION - 1)
    return parts.select(*rows.columns, F.explode(F.sequence(F.col("portion") * PORTION, last)).alias("copy"))


def shuffled_rows(rows: DataFrame, features: Sequence[str], reorderings: int, groups: int) -> DataFrame:
    """All rows once for each feature (``position`` from 1) and reordering, with that feature shuffled."""
    position = F.explode(F.sequence(F.lit(1), F.lit(len(features)))).alias("position")
    times = F.explode(F.sequence(F.lit(1), F.lit(reorderings))).alias("time")
    dealt = numbered_copies(rows).select("*", position).select("*", times)
    place = F.xxhash64("position", "time", *rows.columns, "copy")
    dealt = dealt.withColumn("place", place).withColumn("group", F.pmod(F.xxhash64("place"), F.lit(groups)))
    line = Window.partitionBy("position", "time", "group").orderBy("place", "copy")
    whole = line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own = F.array(*features)[F.col("position") - 1]
    moved = dealt.withColumn("own", own).withColumn("value", F.coalesce(F.lag("own").over(line), F.last("own").over(whole)))
    changed = [F.when(F.col("position") == k + 1, F.col("value")).otherwise(F.col(f)).alias(f) for k, f in enumerate(features)]
    others = [c for c in rows.columns if c not in features]
    return moved.select("position", *others, *changed)


def importances_by_shuffling(
    model: GBTRegressionModel | None, test: DataFrame, features: Sequence[str], label: str = LABEL, reorderings: int = REORDERINGS,
) -> DataFrame:
    """Per feature: the model's error on the test rows, and how much it grows when the feature is shuffled."""
    spark = test.sparkSession
    rows = complete_rows(test, features, label).select(label, *(F.col(f).cast("double") for f in features))
    rows = stage_table(spark, rows, "test-rows")
    n = rows.count()
    names = F.posexplode(F.array(*(F.lit(f) for f in features))).alias("at", "feature")
    frame = spark.range(1).select(names).select((F.col("at") + 1).cast("bigint").alias("position"), "feature")
    if model is None or n == 0:
        nothing = F.lit(None).cast("double")
        return frame.select("*", F.lit(n).cast("bigint").alias("n_test"), nothing.alias("rmse"), nothing.alias("importance"))
    square = F.pow(F.col(label) - F.col("prediction"), 2)
    rmse = predict(model, rows, features).agg(F.sqrt(F.avg(square))).first()[0]
    shuffled = shuffled_rows(rows, features, reorderings, -(-n // GROUP_ROWS))
    errors = predict(model, shuffled, features).groupBy("position").agg(F.sqrt(F.avg(square)).alias("error"))
    return frame.join(errors, "position").select(
        "position", "feature", F.lit(n).cast("bigint").alias("n_test"), F.lit(rmse).alias("rmse"), (F.col("error") - rmse).alias("importance")
    )


def permutation_importances(table: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Importances on test areas, of the model fitted on train areas only.

    Rows are put in an order of their own first, since sums over rows in another order
    can tip a close decision between two splits of a tree.
    """
    ordered = table.repartition(*table.columns).sortWithinPartitions(*table.columns)
    split = with_split(stage_table(table.sparkSession, ordered, "model-input"))
    train = split.where("split = 'train'")
    model = None if complete_rows(train, features).isEmpty() else fit_gbt(train, features)
    return importances_by_shuffling(model, split.where("split = 'test'"), features)
