"""Find all documents whose sets of word n-grams are similar, by an exact Jaccard join.

Similar sets share one of their first n-grams in any fixed order of all n-grams.  Here
rare ones come first, so most documents share nothing there and few pairs are compared.
How many first ones count follows from the similarity asked for: to share 90% of their
n-grams, two sets can't differ in more than a tenth.

1. Documents with enough n-grams that nobody else has are set aside: their first ones
   are all their own.  A fifth of the n-grams, chosen by hash, is enough to see that.
2. For the others, n-grams are counted exactly and the first ones joined.  Sizes, places
   in the order (what follows can't make up for what is missing) and bit patterns of the
   whole sets (which bound how far the sets differ) leave few pairs.
3. Each pair left is verified once on the full sets.

In a crowd of near copies, each is first compared with the member that has the fewest
n-grams of its own, as a rule the original.  Only documents that this didn't bring
together are then compared with each other, so a crowd costs no square of its size.

Defined results for unusual input:

* null and empty texts, and texts of only white space, have no n-grams and link with
  nothing; a text with fewer words than an n-gram is a single short one;
* equal sets are one node of the join, however many documents have them;
* rows without a ``doc_id`` take part; a component of such rows alone has no name;
* very long texts are read whole, and their first n-grams are in proportion;
* an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.llm.bitmaps import bitmap_of, is_set, place_of
from arealens.llm.components import connected_components
from arealens.llm.words import column_words, mix, shingles
from arealens.session import stage_table

WORDS = 3
MIN_PERCENT = 90
#: One n-gram in so many is looked at to find documents that share too little with others.
PROBE_EVERY = 5
#: 64-bit words of a set's bit pattern.
PATTERN_WORDS = 4


def _ngram_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams as sorted hashes."""
    for words in column_words(column):
        for lo, hi in zip(words.bounds[:-1], words.bounds[1:]):
            yield np.unique(shingles(words.hashes[lo:hi], min(width, hi - lo))) if hi > lo else words.hashes[:0]


def _signed(own: np.ndarray) -> np.ndarray:
    return own.view(np.int64)


def ngram_signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per row: its key and id, size and hash (``node``) of its set, and the n-grams to look up first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, probes = [], [], []
            for own in _ngram_sets(batch.column(2), width):
                sizes.append(len(own))
                nodes.append(int(mix(mix(own).sum(keepdims=True) + np.uint64(len(own))).view(np.int64)[0]))
                probes.append(_signed(own[own % np.uint64(PROBE_EVERY) == 0]))
            columns = [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())]
            columns.append(pa.array(probes, pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "size", "node", "probe"])

    schema = "row bigint, doc_id bigint, size bigint, node bigint, probe array<bigint>"
    return docs.select(_row_key(), F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, schema)


def _row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("bigint"), F.col("text")).alias("row")


def first_ones(size: Column, min_percent: int) -> Column:
    """Of so many first n-grams, similar sets share at least one."""
    return size - F.ceil(size * min_percent / F.lit(100)) + 1


def _short(ngram: Column) -> Column:
    """48 bits of an n-gram's hash.  Two that share them are taken for one, which can only add pairs to verify."""
    return F.shiftrightunsigned(ngram, 16)


def sociable_nodes(signatures: DataFrame, min_percent: int) -> DataFrame:
    """Numbered nodes that may be similar to another: too few of their n-grams are known to be theirs alone."""
    owners = signatures.select(F.explode("probe").alias("ngram"), "node").groupBy(_short(F.col("ngram")).alias("ngram"))
    alone = owners.agg(F.min("node").alias("node"), F.max("node").alias("other")).where("node = other")
    nodes = signatures.where("size > 0").groupBy("node").agg(F.min("size").alias("size"), F.min("row").alias("row"))
    counted = nodes.join(alone.groupBy("node").agg(F.count("*").alias("alone")), "node", "left")
    sociable = counted.where(F.coalesce("alone", F.lit(0)) < first_ones(F.col("size"), min_percent))
    return sociable.select("row", "node", F.monotonically_increasing_id().alias("number"))


def _whole_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """The full set of each node and its bit pattern: bit b says whether an odd number of n-grams falls on b.

    A bitmap of the nodes' rows picks their texts, which aren't shuffled however many nodes there are.
    """
    bitmap = bitmap_of(nodes.select(place_of("row").alias("place")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(is_set(bitmap, batch.column(2).to_numpy())))
            sets = list(_ngram_sets(batch.column(1), width))
            patterns = []
            for own in sets:
                odd = np.bincount((own >> np.uint64(32)).astype(np.int64) % (64 * PATTERN_WORDS), minlength=64 * PATTERN_WORDS) & 1
                patterns.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            lists = pa.list_(pa.int64())
            columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64())]
            columns += [pa.array([_signed(s) for s in sets], lists), pa.array(patterns, lists)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "size", "ngrams", "pattern"])

    texts = docs.select(_row_key(), "text").withColumn("place", place_of("row"))
    schema = "row bigint, size bigint, ngrams array<bigint>, pattern array<bigint>"
    sets = texts.mapInArrow(run, schema).dropDuplicates(["row"]).join(nodes, "row")
    return sets.select(F.col("number").alias("node"), "size", "ngrams", "pattern")


def rare_first(sets: DataFrame, min_percent: int) -> DataFrame:
    """The first n-grams of each set that others have, too, with their ``place``.

    ``own`` counts those that come before them all, since nobody else has them.  An n-gram
    is told by how many sets have it, then by its hash; as one number it sorts by both.
    """
    each = sets.select("node", F.explode("ngrams").alias("ngram"))
    often = each.groupBy("ngram").agg(F.count("*").alias("often")).where("often > 1")
    rank = F.shiftleft(F.least("often", F.lit(32767)), 48).bitwiseOR(_short(F.col("ngram")))
    shared = each.join(often, "ngram").groupBy("node").agg(F.array_sort(F.collect_list(rank)).alias("shared"))
    placed = sets.drop("ngrams").join(shared, "node").withColumn("own", F.col("size") - F.size("shared"))
    length = F.greatest(first_ones(F.col("size"), min_percent) - F.col("own"), F.lit(0)).cast("int")
    first = placed.withColumn("first", F.slice("shared", F.lit(1), length))
    places = first.select("node", "size", "own", "pattern", F.posexplode("first").alias("at", "ngram"))
    return places.select("node", "size", "own", "pattern", "ngram", (F.col("own") + F.col("at")).alias("place"))


def _may_be_similar(min_percent: int) -> Column:
    """What sizes, places and patterns of ``x`` and ``y`` say, without their sets."""
    both = F.col("x.size") + F.col("y.size")
    common = F.ceil(both * min_percent / F.lit(100 + min_percent))
    following = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    differing = sum(
        (F.bit_count(F.col("x.pattern")[k].bitwiseXOR(F.col("y.pattern")[k])) for k in range(PATTERN_WORDS)), F.lit(0)
    )
    sizes = F.least("x.size", "y.size") * 100 >= F.greatest("x.size", "y.size") * min_percent
    return sizes & (following >= common) & (differing <= both - 2 * common)


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def verified(sets: DataFrame, pairs: DataFrame, min_percent: int) -> DataFrame:
    """Pairs whose full sets are similar enough."""
    pairs = stage_table(sets.sparkSession, pairs, "ngram-pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    own = sets.select("node", "size", "ngrams").join(ends, "node", "left_semi")
    both = pairs.join(own.toDF("a", "a_size", "a_ngrams"), "a").join(own.toDF("b", "b_size", "b_ngrams"), "b")
    common = F.size(F.array_intersect("a_ngrams", "b_ngrams"))
    return both.where(common * 100 >= (F.col("a_size") + F.col("b_size") - common) * min_percent).select("a", "b")


def _components(sets: DataFrame, min_percent: int) -> DataFrame:
    """``node`` and ``component`` of all nodes that are similar to another."""
    spark = sets.sparkSession
    first = stage_table(spark, rare_first(sets, min_percent), "first-ngrams")
    entry = F.struct("node", "size", "place", "pattern")
    members = first.select("ngram", entry.alias("x"))
    leaders = first.groupBy("ngram").agg(F.min(F.struct("own", "node", "size", "place", "pattern")).alias("y"))
    near = members.join(leaders, "ngram").where("x.node <> y.node").where(_may_be_similar(min_percent))
    known = connected_components(verified(sets, _pairs(near), min_percent))
    grouped = first.join(known, "node", "left").withColumn("group", F.coalesce("component", "node"))
    mixed = grouped.groupBy("ngram").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g <> h")
    entry = F.struct("node", "size", "place", "pattern", "group")
    left = grouped.join(mixed, "ngram", "left_semi").select("ngram", entry.alias("x"))
    right = left.withColumnRenamed("x", "y")
    rest = left.join(right, "ngram").where("x.group < y.group").where(_may_be_similar(min_percent))
    links = verified(sets, _pairs(rest), min_percent)
    return connected_components(links.union(known.toDF("a", "b")))


def similar_documents(docs: DataFrame, width: int = WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: its number of n-grams and the smallest id that links lead to."""
    spark = docs.sparkSession
    signatures = stage_table(spark, ngram_signatures(docs, width), "ngram-signatures")
    nodes = stage_table(spark, sociable_nodes(signatures, min_percent), "sociable-nodes")
    sets = stage_table(spark, _whole_sets(docs, nodes, width), "ngram-sets")
    rows = signatures.select("doc_id", "size", "node")
    ids = rows.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
    linked = _components(sets, min_percent).toDF("number", "component")
    linked = linked.union(linked.select("component", "component").distinct())
    linked = linked.join(nodes, "number").select("node", "component").join(ids, "node")
    names = linked.groupBy("component").agg(F.min("least").alias("name"))
    named = ids.join(linked.join(names, "component").select("node", "name"), "node", "left")
    named = named.select("node", F.coalesce("name", "least").alias("component_id"))
    alone = F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.join(named, "node", "left").select("doc_id", F.col("size").alias("n_shingles"), alone.alias("component_id"))


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word runs."""
    return similar_documents(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
