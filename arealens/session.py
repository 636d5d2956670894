"""Where jobs keep their written tables and streaming checkpoints.

Jobs that write tables or run streams place them under the shared checkpoint
folder that the cluster names in ``spark.checkpoint.dir``.  Only a local
session without that setting gets a fresh private folder, so that tests and
single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for local sessions."""
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
            )
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="arealens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the job ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/runs/{name}-{uuid.uuid4().hex[:12]}"


def stage_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the checkpoint folder and read it back.

    Used before iterative work (model fits) that reads one input many times:
    the lineage is cut, the input survives lost executors, and reading the
    files back splits them by size, so small inputs become few partitions
    and large ones many.
    """
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
