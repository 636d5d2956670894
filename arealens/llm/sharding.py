"""Cut a corpus into shards of nearly equal bytes that keep equal texts together.

Texts are ordered by a hash; equal texts fall into the same of 65,536 cells.  A cell
is the atomic group: a binary search finds the smallest capacity with which the cells,
in order, fill no more than the wanted number of shards, and the cells are cut there.
Only the cells' sizes, a table of fixed length, leave the cluster.

Defined results for unusual input:

* a null text has no bytes, goes where empty texts go, and counts its overhead only;
* repeated rows go to one shard and get a slot each;
* one text may outweigh a fair shard; it then fills a shard of its own;
* an empty table gives an empty result; extra columns are returned unchanged.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arealens.session import stage_table

SHARDS = 24
#: Bytes that a row takes besides its text.
ROW_OVERHEAD = 8

_CELL_BITS = 16
#: Parts of a shard that are numbered on their own.
_PARTS = 1024


def row_size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ROW_OVERHEAD


def text_cell() -> Column:
    """The cell of a text: the leading bits of its hash."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 64 - _CELL_BITS).cast("int")


def fill(ends: list[int], capacity: int, shards: int) -> list[int] | None:
    """Where each next shard begins if every one takes all it can; None if they don't suffice.

    ``ends`` are running totals of the groups' sizes.
    """
    cuts, at, total = [], 0, 0
    for _ in range(shards):
        at = bisect_right(ends, total + capacity, at)
        if at == len(ends):
            return cuts
        total = ends[at - 1] if at else 0
        cuts.append(at)
    return None


def smallest_cuts(sizes: list[int], shards: int) -> list[int]:
    """First groups of the second and later shards, for the least possible largest shard."""
    if not sizes:
        return []
    ends = list(accumulate(sizes))
    low, high = max(max(sizes), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fill(ends, middle, shards) is not None else (middle + 1, high)
    return fill(ends, low, shards) or []


def place_rows(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Rows with ``doc_id``, ``size`` and ``cell`` get ``shard`` and a gapless ``slot`` in it."""
    cells = sorted(rows.groupBy("cell").agg(F.sum("size")).collect())
    cuts = [cells[k][0] for k in smallest_cuts([size for _, size in cells], shards)]
    shard = sum((F.col("cell") >= cut).cast("int") for cut in cuts) if cuts else F.lit(0)
    part = F.pmod(F.xxhash64("doc_id", "cell"), F.lit(_PARTS))
    rows = rows.withColumns({"shard": shard, "part": part})

    # any one text's copies are spread over all parts of their shard
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    counts = stage_table(rows.sparkSession, counts, "shard-parts")
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "cell"))
    numbered = rows.withColumn("slot", number - 1).join(counts, ["shard", "part"])
    return numbered.withColumn("slot", F.col("slot") + F.col("before")).drop("part", "before")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` as the struct ``row``, with size, shard and slot, ready to be written by shard."""
    rows = docs.select("doc_id", F.struct("*").alias("row"), row_size().alias("size"), text_cell().alias("cell"))
    return place_rows(rows, shards).select("row", "size", "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    crc = F.crc32(F.encode(F.coalesce("text", F.lit("")), "utf-8")).alias("text_crc32")
    rows = stage_table(
        spark, docs.select("doc_id", row_size().alias("size"), crc, text_cell().alias("cell")), "shard-rows"
    )
    return place_rows(rows).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
