"""Turn a raw corpus into shards for training, one written stage after another."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.llm.decontamination import drop_contaminated
from arealens.llm.mixing import mix_documents
from arealens.llm.near_duplicates import keep_one_per_group
from arealens.llm.quality import keep_usual_documents
from arealens.llm.sharding import shard_documents
from arealens.session import stage_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents whose text statistics are outliers in their language and source."""
    return keep_usual_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that hold an item of the benchmark table."""
    benchmark = spark.read.parquet(os.path.join(tables_dir, "benchmark.parquet"))
    return drop_contaminated(docs, benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document may be repeated."""
    return mix_documents(docs)


def shard_rows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every row its size, its shard and its slot there.

    Where the documents have a column of such a name, theirs keeps it and the new one is
    called ``new_size``, ``new_shard`` or ``new_slot``.
    """
    taken = {name.lower() for name in docs.columns}
    added = []
    for column in ("size", "shard", "slot"):
        name = column
        while name in taken:
            name = f"new_{name}"
        added.append(F.col(column).alias(name))
    return shard_documents(docs).select("row.*", *added)


#: Each stage takes what the one before it kept; all but the last return the documents' columns.
STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("shards", shard_rows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the documents table, writing each result before the next stage."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    for name, stage in STAGES[:-1]:
        docs = stage_table(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
