"""An idempotent changelog sink for streaming jobs, and readers of its latest state.

Stateful streams run in update mode: each micro-batch emits only the keys
whose state changed.  ``write_epoch`` stores those rows under the batch's epoch
with dynamic partition overwrite, so a batch replayed after a failure rewrites
its own partition instead of appending twice.  The current table is then the
row of each key from the latest epoch that wrote it (``latest_rows``), which is
one partial aggregation over the changelog.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_epoch(batch: DataFrame, epoch_id: int, path: str, partition_cols: Sequence[str] = ()) -> None:
    """Store one micro-batch's rows under ``epoch=<epoch_id>``, replacing an earlier attempt."""
    (
        batch.withColumn("epoch", F.lit(int(epoch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch", *partition_cols)
        .parquet(path)
    )


def read_changelog(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows of a changelog, or an empty frame of ``schema`` when nothing was written."""
    try:
        return spark.read.parquet(path)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return spark.createDataFrame([], schema)
        raise


def latest_rows(changelog: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the values written by the latest epoch (keys may be null)."""
    latest = changelog.groupBy(*keys).agg(
        F.max(F.struct("epoch", *values)).alias("_latest")
    )
    return latest.select(*keys, *[F.col("_latest").getField(v).alias(v) for v in values])
