"""Find near-duplicate documents with a forest of sorted MinHash signatures.

A document's word shingles are summed up by MinHash values.  Each tree of the
forest sorts all documents by its own run of those values; a document's
candidates are its neighbours in that order, as long as they share a prefix.
Where more documents share a prefix than a window of neighbours holds, the rest
of their pairs is found exactly, by a join on each document's rarest shingles.
Candidates are compared on their full shingle sets, and linked documents form
components.

Defined results for unusual input:

* null and empty texts, and texts of only white space, have no shingles and stay
  alone; texts with fewer words than a shingle are compared as one short shingle;
* documents with equal shingle sets, repeated rows among them, are one node, so
  thousands of copies cost no comparison;
* rows are told apart by id and text, so rows without a ``doc_id`` and different texts
  under one id are compared like all others; a component is named after its smallest id,
  and has no name if no row has an id;
* an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arealens.llm.bitmaps import FILTER_BITS, bitmap_of, is_set, place_of
from arealens.llm.components import connected_components
from arealens.llm.words import column_words, mix, shingles
from arealens.session import stage_table

MIN_PERCENT = 80
SHINGLE_WORDS = 5

TREES = 20
#: MinHash values in a tree's sort key.
DEPTH = 6
#: Neighbours on one side that share at least this many values are candidates.
MIN_PREFIX = 2
NEIGHBOURS = 2
#: Shingles are ranked by how many of these numbers of crowded documents they exceed.
#: Those that exceed none join nothing; those that exceed all are common.
CROWDS = (1, 2, 4, 8, 16, 64)
#: 64-bit words of a set's bit pattern, which tells sets apart that differ by too much to be linked.
PATTERN_WORDS = 8
#: Tasks that share the documents of one common shingle.
SALTS = 16
#: Two documents that share one of so many shingles before this one have met there already.
LOOK_BACK = 8

_rng = np.random.Generator(np.random.PCG64(20240229))
_FACTORS = _rng.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint64).astype(np.uint32)
_SALTS = (np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F))


def text_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """A text's shingles in order; a short text is one shingle, an empty one has none."""
    return shingles(hashes, min(width, len(hashes))) if len(hashes) else hashes


def _signature(own: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a shingle set."""
    out = np.full(TREES * DEPTH, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(own), 4096):
        part = (own[at : at + 4096] >> np.uint64(32)).astype(np.uint32)
        values = (part[None, :] ^ _SHIFTS[:, None]) * _FACTORS[:, None]
        np.minimum(out, values.min(axis=1), out=out)
    return out


def shingle_signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per row: its key and id, number of shingles, two hashes of the set, and a sort key for each tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, first, second, keys = [], [], [], []
            for words in column_words(batch.column(2)):
                for lo, hi in zip(words.bounds[:-1], words.bounds[1:]):
                    own = np.unique(text_shingles(words.hashes[lo:hi], width))
                    counts.append(len(own))
                    first.append(int(mix(own ^ _SALTS[0]).sum().view(np.int64)))
                    second.append(int(mix(own ^ _SALTS[1]).sum().view(np.int64)))
                    values = _signature(own) if len(own) else np.empty(0, np.uint32)
                    trees = values.astype(">u4").tobytes()  # big-endian bytes sort as the values do
                    keys.append([trees[k : k + 4 * DEPTH] for k in range(0, len(trees), 4 * DEPTH)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(counts, pa.int64()),
                    pa.array(first, pa.int64()),
                    pa.array(second, pa.int64()),
                    pa.array(keys, pa.list_(pa.binary())),
                ],
                names=["row", "doc_id", "n_shingles", "set_a", "set_b", "keys"],
            )

    schema = "row bigint, doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, keys array<binary>"
    return docs.select(row_key().alias("row"), F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def row_key() -> Column:
    """Tells rows apart by id and text."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), F.col("text"))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of neighbours with a common prefix, from sorted rows.

    A row that shares its prefix with one beyond the window is paired with itself.
    """
    reach = NEIGHBOURS + 1
    tree, rows = np.empty(0, np.int32), np.empty(0, np.int64)
    keys = np.empty((0, MIN_PREFIX), np.uint32)
    for batch in batches:
        own = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32)
        keys = np.concatenate([keys[-reach:], own.reshape(-1, DEPTH)[:, :MIN_PREFIX]])
        tree = np.concatenate([tree[-reach:], batch.column(0).to_numpy()])
        rows = np.concatenate([rows[-reach:], batch.column(2).to_numpy()])
        fresh = len(rows) - batch.num_rows
        left, right = [], []
        for step in range(1, reach + 1):
            at = np.arange(max(fresh, step), len(rows))
            at = at[(tree[at] == tree[at - step]) & (keys[at] == keys[at - step]).all(axis=1)]
            if step < reach:
                left.append(rows[at - step])
                right.append(rows[at])
            else:
                crowded = np.unique(np.concatenate([rows[at - step], rows[at]]))
                left.append(crowded)
                right.append(crowded)
        a, b = np.concatenate(left), np.concatenate(right)
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


def candidate_pairs(nodes: DataFrame) -> DataFrame:
    """Distinct pairs of neighbours over all trees; crowded nodes are paired with themselves, too.

    Range partitions split any crowded region.  The few neighbours parted by a
    partition's border in one tree meet in the others.
    """
    rows = nodes.select(F.posexplode("keys").alias("tree", "key"), "node")
    order = ["tree", "key", "node"]
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return ranges.mapInArrow(_neighbours, "a bigint, b bigint").distinct()


def _pattern(own: np.ndarray) -> np.ndarray:
    """A set's bit pattern: bit b says whether an odd number of shingles falls on b."""
    bits = 64 * PATTERN_WORDS
    odd = np.bincount((own % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_link(min_percent: int) -> Column:
    """Whether sets ``x`` and ``y`` can be similar, by their sizes and patterns.

    Two sets differ by at least as many shingles as their patterns do by bits.
    """
    least, most = F.least("x.size", "y.size"), F.greatest("x.size", "y.size")
    apart = (F.bit_count(F.col("x.pattern")[k].bitwiseXOR(F.col("y.pattern")[k])) for k in range(PATTERN_WORDS))
    near = (100 + min_percent) * sum(apart, F.lit(0)) <= (100 - min_percent) * (least + most)
    return (100 * least >= min_percent * most) & near


def _shingle_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Shingle sets of these nodes, and of few others, with sizes and patterns; texts aren't shuffled."""
    bitmap = bitmap_of(nodes.select(place_of("node").alias("place")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(is_set(bitmap, batch.column(2).to_numpy())))
            sets = [
                np.unique(text_shingles(words.hashes[lo:hi], width))
                for words in column_words(batch.column(1))
                for lo, hi in zip(words.bounds[:-1], words.bounds[1:])
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([own.tobytes() for own in sets], pa.binary()),
                    pa.array([len(own) for own in sets], pa.int64()),
                    pa.array([_pattern(own) for own in sets], pa.list_(pa.int64())),
                ],
                names=["node", "shingles", "size", "pattern"],
            )

    texts = docs.select(row_key().alias("node"), "text").withColumn("place", place_of("node"))
    schema = "node bigint, shingles binary, size bigint, pattern array<bigint>"
    sets = texts.mapInArrow(run, schema).dropDuplicates(["node"])
    return stage_table(docs.sparkSession, sets, "shingle-sets")


def _similar(min_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x = np.frombuffer(left.as_buffer(), np.uint64)
                y = np.frombuffer(right.as_buffer(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= min_percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def alike_pairs(sets: DataFrame, pairs: DataFrame, min_percent: int) -> DataFrame:
    """Pairs without those that sizes and patterns show to be unlike, so that few whole sets are shuffled."""
    outline = F.struct("size", "pattern")
    x, y = (sets.select(F.col("node").alias(a), outline.alias(b)) for a, b in (("a", "x"), ("b", "y")))
    return pairs.join(x, "a").join(y, "b").where(_may_link(min_percent)).select("a", "b")


def linked_pairs(sets: DataFrame, pairs: DataFrame, min_percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough for a link."""
    sets = sets.select("node", "shingles")
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    return both.select("a", "b", "left", "right").mapInArrow(_similar(min_percent), "a bigint, b bigint")


def _each_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        every = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(every)], names=["shingle"])


def _rarest_shingles(bitmaps: list[np.ndarray], min_percent: int):
    """Per set: its size, its rarest shingles, a hash of its common ones, and its bit pattern.

    The rarest are as many as it takes for similar sets to share one, without those of a
    single set.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, rare, common, template, patterns = [], [], [], [], []
            for value in batch.column(1):
                own = np.frombuffer(value.as_buffer(), np.uint64)
                place = own >> np.uint64(64 - FILTER_BITS)
                rank = sum(is_set(bitmap, place).astype(np.int8) for bitmap in bitmaps)
                often = rank == len(bitmaps)
                first = np.argsort(rank, kind="stable")[: len(own) * (100 - min_percent) // 100 + 1]
                sizes.append(len(own))
                rare.append(own[first[(rank[first] > 0) & ~often[first]]].view(np.int64))
                common.append(own[first[often[first]]].view(np.int64))
                template.append(int(mix(own[often] ^ _SALTS[0]).sum().view(np.int64)))
                patterns.append(_pattern(own))
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(rare, lists), pa.array(common, lists), pa.array(template, pa.int64()), pa.array(patterns, lists)],
                names=["node", "size", "rare", "common", "template", "pattern"],
            )

    return run


def _listed(rows: DataFrame, shingles: str, name: str) -> DataFrame:
    """One row for each listed shingle, with those just before it."""

    def entry(shingle: Column, at: Column) -> Column:
        before = F.slice(shingles, F.greatest(at - LOOK_BACK, F.lit(0)) + 1, F.least(at, F.lit(LOOK_BACK)))
        return F.struct(shingle.alias("shingle"), before.alias("before"))

    each = rows.withColumn("entry", F.explode(F.transform(shingles, entry)))
    own = F.struct("node", "size", "pattern", "group", "stands", "entry.before")
    return each.select("entry.shingle", "salt", own.alias(name))


def meeting_pairs(shingles: str, left: DataFrame, right: DataFrame, once: Column, min_percent: int) -> DataFrame:
    """Pairs of different groups that list a shingle in common and may be similar.

    A pair is made at the first shingle that both list.  At later ones, those listed just
    before show that it was made already; few pairs are made again.
    """
    fits = (F.col("x.group") != F.col("y.group")) & once & _may_link(min_percent)
    first = ~F.arrays_overlap("x.before", "y.before")
    found = _listed(left, shingles, "x").join(_listed(right, shingles, "y"), ["shingle", "salt"]).where(fits & first)
    return found.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))


def crowded_pairs(sets: DataFrame, components: DataFrame, min_percent: int) -> DataFrame:
    """Pairs to compare so that all links between these sets' components are found.

    Similar sets share one of their rarest shingles, in any fixed order of all shingles;
    here common ones come last.  Pairs that share a rare one are all candidates.  Other
    similar pairs have nothing but common shingles in common.  Of the sets with equal
    common shingles the smallest is then similar to whatever the others are similar to,
    so it stands for them: each set meets only these, and the components are the same
    as if all pairs had been compared.  Sizes and patterns tell most unlike sets apart, so
    most pairs that aren't similar are never made.
    """
    spark = sets.sparkSession
    counts = sets.select("shingles").mapInArrow(_each_shingle, "shingle bigint").groupBy("shingle").count()
    counts = stage_table(spark, counts.where("count > 1").select(place_of("shingle").alias("place"), "count"), "shared-shingles")
    bitmaps = [bitmap_of(counts.where(F.col("count") > crowd)) for crowd in CROWDS]
    schema = "node bigint, size bigint, rare array<bigint>, common array<bigint>, template bigint, pattern array<bigint>"
    rarest = stage_table(spark, sets.mapInArrow(_rarest_shingles(bitmaps, min_percent), schema), "rarest-shingles")
    smallest = rarest.where(F.size("common") > 0).groupBy("template").agg(F.min(F.struct("size", "node")).alias("least"))
    smallest = smallest.select(F.col("least.node").alias("node"), F.lit(True).alias("stands"))
    known = rarest.join(components, "node", "left").join(smallest, "node", "left").select(
        "node", "size", "pattern", "rare", "common", F.coalesce("component", "node").alias("group"), F.coalesce("stands", F.lit(False)).alias("stands")
    )
    known = stage_table(spark, known, "rarest-shingles")

    ordered = F.col("x.node") < F.col("y.node")
    plain = known.withColumn("salt", F.lit(0))
    dealt = known.withColumn("salt", F.pmod("node", F.lit(SALTS)).cast("int"))
    copied = known.where("stands").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    rare = meeting_pairs("rare", plain, plain, ordered, min_percent)
    common = meeting_pairs("common", dealt, copied, ~F.col("x.stands") | ordered, min_percent)
    return rare.union(common).distinct()


def _link_documents(docs: DataFrame, nodes: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Components of ``nodes`` (node, keys), as (node, component) for linked ones.

    Neighbours are compared first; then crowded nodes of different components.
    """
    spark = docs.sparkSession
    found = stage_table(spark, candidate_pairs(nodes), "candidates")
    pairs, crowded = found.where("a <> b"), found.where("a = b").select(F.col("a").alias("node"))
    sets = _shingle_sets(docs, found.select(F.explode(F.array("a", "b")).alias("node")), width)
    alike = stage_table(spark, alike_pairs(sets, pairs, min_percent), "candidates")
    components = connected_components(linked_pairs(sets, alike, min_percent))
    more = crowded_pairs(sets.select("node", "shingles").join(crowded, "node", "left_semi"), components, min_percent)
    more = stage_table(spark, more.join(pairs, ["a", "b"], "left_anti"), "candidates")
    return connected_components(linked_pairs(sets, more, min_percent).union(components.toDF("a", "b")))


def _grouped_rows(docs: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Each row's key, id and number of shingles, and the ``first`` row of its component: that of the smallest id."""
    signatures = stage_table(docs.sparkSession, shingle_signatures(docs, width), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    filled = signatures.where("n_shingles > 0")
    itself = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    sets = filled.groupBy(*same).agg(F.min("row").alias("node"), F.min(itself).alias("least"))
    nodes = filled.select(F.col("row").alias("node"), "keys").join(sets.select("node"), "node", "left_semi")
    components = _link_documents(docs, nodes.dropDuplicates(["node"]), width, min_percent)
    linked = sets.join(components, "node")
    linked = linked.union(sets.join(components.select(F.col("component").alias("node")).distinct(), "node").withColumn("component", F.col("node")))
    names = linked.groupBy("component").agg(F.min("least").alias("first"))
    named = linked.select("node", "component").join(names, "component").select("node", "first")
    members = sets.join(named, "node", "left").select(*same, F.coalesce("first", "least").alias("first"))
    return (
        signatures.drop("keys")
        .join(members, same, "left")
        .select("row", "doc_id", "n_shingles", F.coalesce("first", itself).alias("first"))
    )


def near_duplicate_groups(
    docs: DataFrame, width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """One row per document with its component's smallest id; ``kept`` marks that document."""
    return (
        _grouped_rows(docs, width, min_percent)
        .select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def keep_one_per_group(
    docs: DataFrame, width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """``docs`` without near duplicates: one row stays of each component.

    Rows without words are no duplicates of each other unless all their columns are equal.
    """
    key, order = "near duplicate key", "near duplicate order"
    dropped = _grouped_rows(docs, width, min_percent).where("row <> first.row")
    dropped = dropped.select(F.col("row").alias(key)).distinct()
    kept = docs.withColumn(key, row_key()).join(dropped, key, "left_anti")
    wordless = ~F.coalesce(F.col("text").rlike(r"[^ \t\n\x0B\f\r]"), F.lit(False))
    whole = F.when(wordless, F.to_json(F.struct(*(docs[c] for c in docs.columns))))
    first = Window.partitionBy(key, whole).orderBy(key)
    return kept.withColumn(order, F.row_number().over(first)).where(F.col(order) == 1).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table, on four-word shingles."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    return near_duplicate_groups(docs, width=4)
