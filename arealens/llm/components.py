"""Connected components of a table of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.session import stage_table


def _to_smallest(links: DataFrame) -> DataFrame:
    """Attach each node's neighbours, and the node itself, to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
    joined = links.join(smallest, "a")
    moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(smallest.toDF("a", "b")).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest id of its ``component``, for every node of ``links`` (a, b).

    Each round links neighbours to their smallest common node: first the larger
    neighbours of every node, then the smaller ones.  When nothing moves any more,
    every component is a star around its smallest node.  The links stay in
    written tables; only a count and a checksum reach the caller's process.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stage_table(spark, edges.where("a <> b").distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where("b > a").join(smallest, "a")
        edges = larger.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        edges = stage_table(spark, _to_smallest(edges), "links")
