"""Mix sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order, again and again.  A
document's virtual finish time is what its source has sent by its end, over the
source's target.  All queued copies are sorted by that time and cut where their
total reaches the budget, so every source stops near its target.  As the time only
grows along a source's queue, the cut is one place per source: how many full
rounds it sends, and up to which document it sends another.

Defined results for unusual input:

* null and empty texts have size 0 and are taken as often as their neighbours in
  the queue, which adds nothing to any total;
* a null source is a source, ordered last;
* wholly equal rows share a place in the queue, so they are taken alike;
* if no text has a word, all targets are 0 and nothing is taken;
* an empty table gives an empty result; extra columns are not read, and
  :func:`mix_documents` returns them unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arealens.session import stage_table

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: No document is taken more often than this.
MAX_ROUNDS = 3
WORD = r"[^\x20\x09-\x0D]+"

#: Parts of a queue, and of the time line, that are summed up on their own.
_QUEUE_BITS = 12
_SLICES = 65536


def text_size(text: Column) -> Column:
    """The number of words."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def queue_place() -> Column:
    """A row's place in its source's shuffled queue."""
    return F.xxhash64(F.lit("queue"), "doc_id", "text")


def source_targets(queue: DataFrame) -> DataFrame:
    """Each source's size and target; all targets sum up to all sizes.

    Targets go by weight up to ``MAX_ROUNDS`` times a source's size.  In the order of
    that limit over the weight, the first source that can take its share of what the
    limited ones before it leave sets the level for all others.
    """
    sizes = queue.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS)))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), turn + 1).cast("double")
    weighed = sizes.withColumn("weight", weight)
    limit = MAX_ROUNDS * F.col("source_size")
    by_level = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(rest))
    fits = F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))
    level = F.first(fits, ignorenulls=True).over(everything)
    return levels.select(
        "source", "source_size", F.least(limit.cast("double"), level * F.col("weight")).alias("target")
    )


def _running_total(rows: DataFrame, keys: list[str], part: Column, order: str) -> DataFrame:
    """``reached``: the sum of ``size`` up to each row, added up by parts of the order."""
    rows = rows.withColumn("part", part)
    parts = rows.groupBy(*keys, "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *(F.col(k).alias(f"{k}_of_part") for k in keys),
        F.col("part").alias("same_part"),
        F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("before"),
    )
    same = F.col("part") == F.col("same_part")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"{k}_of_part"))
    within = F.sum("size").over(Window.partitionBy(*keys, "part").orderBy(order))
    summed = rows.withColumn("reached", within).join(parts, same)
    return summed.withColumn("reached", F.col("reached") + F.col("before")).select(*rows.columns, "reached")


def source_cuts(docs: DataFrame) -> DataFrame:
    """Each source's size, target, full ``rounds`` and ``last_place`` of the round after them."""
    spark = docs.sparkSession
    queue = docs.select("source", text_size(F.col("text")).alias("size"), queue_place().alias("place"))
    queue = stage_table(spark, queue, "queue")
    targets = stage_table(spark, source_targets(queue), "targets")

    part = F.shiftright("place", 64 - _QUEUE_BITS)
    reached = _running_total(queue, ["source"], part, "place")
    named = targets.withColumnRenamed("source", "name")
    timed = reached.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rounds = F.sequence(F.lit(0), F.lit(MAX_ROUNDS - 1))
    finish = (F.col("round") * F.col("source_size") + F.col("reached")) / F.col("target")
    copies = timed.where("target > 0").withColumn("round", F.explode(rounds)).select(
        "source", "place", "size", "round", finish.alias("finish")
    )
    copies = stage_table(spark, copies, "copies")

    # the time line is even: every slice of it has about the same share of the budget
    budget = targets.agg(F.sum("source_size")).first()[0] or 0
    slice_ = F.floor(F.col("finish") * _SLICES)
    slices = copies.groupBy(slice_.alias("slice")).agg(F.sum("size").alias("slice_size"))
    so_far = F.sum("slice_size").over(Window.orderBy("slice"))
    full = slices.withColumn("total", so_far).where(F.col("total") <= budget)
    last, total = full.agg(F.max("slice"), F.max("total")).first()
    edge = copies.where(slice_ == (-1 if last is None else last) + 1)
    edge = edge.withColumn("total", F.sum("size").over(Window.orderBy("finish")) + (total or 0))
    end = edge.where(F.col("total") <= budget).agg(F.max("finish")).first()[0]
    end = ((-1 if last is None else last) + 1) / _SLICES if end is None else end

    sent = copies.where(F.col("finish") <= end).groupBy("source")
    last_copy = sent.agg(F.max(F.struct("round", "place")).alias("last"))
    cuts = last_copy.select(
        F.col("source").alias("name"), F.col("last.round").alias("rounds"), F.col("last.place").alias("last_place")
    )
    return stage_table(
        spark, targets.join(cuts, F.col("source").eqNullSafe(F.col("name")), "left").drop("name"), "cuts"
    )


#: The column that :func:`count_copies` adds; its name clashes with none in use.
_MIX = "mix of row"


def count_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct: how often each row is taken, and its source's figures."""
    figures = F.struct("source_size", "target", "rounds", "last_place")
    cuts = source_cuts(docs).select(F.col("source").alias("name of source"), figures.alias(_MIX))
    joined = docs.join(cuts, docs["source"].eqNullSafe(cuts["name of source"])).drop("name of source")
    one_more = (queue_place() <= F.col(_MIX)["last_place"]).cast("int")
    copies = F.coalesce(F.col(_MIX)["rounds"] + one_more, F.lit(0))
    return joined.withColumn(_MIX, F.col(_MIX).withField("copies", copies))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it."""
    counted = count_copies(docs).where(F.col(_MIX)["copies"] > 0)
    repeats = F.explode(F.array_repeat(F.lit(True), F.col(_MIX)["copies"])).alias("copy of row")
    return counted.select(*docs.columns, repeats).drop("copy of row")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    size = text_size(F.col("text"))
    return count_copies(docs.select("doc_id", "text", "source")).select(
        "doc_id",
        size.alias("size"),
        F.col(_MIX)["source_size"].alias("source_size"),
        F.col(_MIX)["target"].alias("target"),
        (size * F.col(_MIX)["copies"]).alias("taken"),
    )
